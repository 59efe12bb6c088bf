"""A chatbot-type classifier trained on the sites already analysed.

Features come from each site's latest home page: the detected widget, whether
a chat exchange was captured, and hashed word counts of the captured
exchange and of the page text. The labels are the stored analyses. Training
(multinomial logistic regression) and scoring are Spark ML jobs, so both run
distributed and the model never needs the whole table on one machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import CHATBOT_TYPES


def site_features(home: DataFrame) -> DataFrame:
    """(site, widget, text, chat_excerpt) -> one text column the pipeline tokenises."""
    widget = F.concat(F.lit("widget_"), F.regexp_replace(F.coalesce("widget", F.lit("none")), r"\W", "_"))
    excerpt = F.coalesce(F.col("chat_excerpt"), F.lit(""))
    has_chat = F.when(excerpt != "", F.lit("has_chat")).otherwise(F.lit("no_chat"))
    return home.withColumn("features_text", F.concat_ws(" ", widget, has_chat, excerpt,
                                                        F.coalesce("text", F.lit(""))))


def chatbot_pipeline(num_features: int = 1 << 14) -> Pipeline:
    labels = StringIndexer(inputCol="chatbot_type", outputCol="label", handleInvalid="skip",
                           stringOrderType="alphabetAsc")
    tok = RegexTokenizer(inputCol="features_text", outputCol="tokens", pattern=r"\W+", minTokenLength=2)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    vec = VectorAssembler(inputCols=["tf"], outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=50, regParam=0.01)
    return Pipeline(stages=[labels, tok, tf, vec, lr])


def train_chatbot_model(labelled: DataFrame, num_features: int = 1 << 14):
    """Fit on rows with ``features_text`` and a known ``chatbot_type``."""
    data = labelled.filter(F.col("chatbot_type").isin(*CHATBOT_TYPES))
    return chatbot_pipeline(num_features).fit(data)


def predict_chatbot(model, sites: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and its probability."""
    indexer = model.stages[0]
    # the label indexer is only needed for training
    scored = PipelineModel(stages=model.stages[1:]).transform(sites)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labelsArray[0])
    out = to_label.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))
