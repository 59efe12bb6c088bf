"""The chatbot-type classifier on made-up sites whose pages and chats tell the type."""

import random

from pyspark.sql import functions as F

from firmgraph.jobs import chatbot_type_predictions
from firmgraph.operators.model import predict_chatbot, site_features, train_chatbot_model
from firmgraph.tables import save_table

CHATS = {
    "chatbot_deterministico": "Choose an option: 1) Services 2) Contacts. I did not understand, choose an option",
    "chatbot_ia_real": "Good question, for a house of that size I would suggest two units, shall I work out the price",
    "sem_chatbot": None,
}


def _sites(n=360, seed=9):
    rng = random.Random(seed)
    words = [f"word{i}" for i in range(200)]
    for i in range(n):
        kind = rng.choice(list(CHATS))
        chat = CHATS[kind] and " ".join(rng.sample(CHATS[kind].split(), 12))
        yield (i, chat and rng.choice(["tidio", "drift"]), " ".join(rng.choices(words, k=60)), chat, kind)


def test_held_out_accuracy(spark):
    sites = site_features(spark.createDataFrame(
        list(_sites()), "company_id long, widget string, text string, chat_excerpt string, chatbot_type string"))
    model = train_chatbot_model(sites.filter("company_id % 4 > 0"))
    held_out = sites.filter("company_id % 4 = 0").withColumnRenamed("chatbot_type", "truth")
    right = predict_chatbot(model, held_out).agg(F.avg((F.col("predicted_type") == F.col("truth")).cast("double")))
    assert right.first()[0] > 0.9  # the largest type has a third of the sites


def test_learns_from_the_end_of_long_pages(spark, tmp_path):
    def save(name, rows, schema):
        save_table(spark.createDataFrame(rows, schema), str(tmp_path), name)

    kinds = {i: list(CHATS)[i % 3] for i in range(60)}
    save("firms", [(i, f"Firm {i}") for i in kinds], "id long, name string")
    save("firm_domains", [(i, f"firm{i}.pt", True) for i in kinds], "company_id long, domain string, validated boolean")
    save("site_analyses", [(i, kind) for i, kind in kinds.items() if i < 48], "company_id long, chatbot_type string")
    save("site_pages", [(f"firm{i}.pt", "", 200, f"<body>{'filler ' * 2000}{kind}</body>", None, None, None)
                        for i, kind in kinds.items()],
         "domain string, path string, status int, html string, error string, fetched_at timestamp, chat_excerpt string")
    got = {r.company_id: r.predicted_type for r in chatbot_type_predictions(spark, str(tmp_path)).collect()}
    assert got == {i: kind for i, kind in kinds.items() if i >= 48}
