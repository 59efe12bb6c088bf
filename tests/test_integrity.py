"""The integrity report on made-up tables with one violation per rule."""

from firmgraph.operators.quality import constraint_check
from firmgraph.tables import conform


def test_one_row_per_rule_and_key(spark):
    def table(name, rows, schema):
        return conform(spark.createDataFrame(rows, schema), name)

    firms = table("firms", [
        (1, "1", "A", "X", "Aveiro", "s"), (1, "2", "B", "X", "Aveiro", "s"), (2, "3", None, "X", "Aveiro", "s"),
        (3, "4", "D", "X", None, "s"), (4, "5", "E", "X", "Aveiro", None), (None, "6", "F", "X", "Aveiro", "s"),
        (5, "7", "G", "X", "Aveiro", "s"), (6, "7", "H", "X", "Aveiro", "s"), (7, None, "G", "X", "Aveiro", "s")],
        "id long, tax_id string, name string, municipality string, district string, source string")
    child = "company_id long"
    tables = {
        "firms": firms,
        "firm_domains": table("firm_domains", [(1,), (99,), (99,), (None,)], child),
        "email_candidates": table("email_candidates", [(1, None), (1, None), (98, "a"), (98, "b")], child + ", email string"),
        "site_analyses": table("site_analyses", [(1, "Sem_chatbot"), (2, None), (3, "sem_chatbot")],
                               child + ", chatbot_type string"),
        "outreach": table("outreach", [(1, "RESPONDEU"), (2, None), (3, "respondeu")], child + ", contact_status string"),
    }
    got = sorted(tuple(r) for r in constraint_check(tables).collect())
    assert got == sorted([
        ("firms", "unique_id", "1", 2), ("firms", "not_null_name", "2", 1), ("firms", "not_null_district", "3", 1),
        ("firms", "not_null_source", "4", 1), ("firms", "not_null_id", "NULL", 1), ("firms", "unique_tax_id", "7", 2),
        ("firms", "unique_name_municipality", "G|X", 2),
        ("firm_domains", "unique_company_id", "99", 2), ("firm_domains", "foreign_key_company_id", "99", 1),
        ("firm_domains", "not_null_company_id", "NULL", 1),
        ("email_candidates", "unique_company_email", "1|NULL", 2), ("email_candidates", "foreign_key_company_id", "98", 1),
        ("site_analyses", "allowed_chatbot_type", "1", 1), ("site_analyses", "allowed_chatbot_type", "2", 1),
        ("outreach", "allowed_contact_status", "1", 1), ("outreach", "allowed_contact_status", "2", 1)])
