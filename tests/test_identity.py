"""Customer identity linking: transitive links through e-mail or name and birthday."""

import unicodedata
from datetime import date

from atelier.plans.identity import link_customer_identities

SCHEMA = "customer_id bigint, customer_name string, customer_email string, customer_birthday date"


def test_links_are_transitive_and_normalised(spark):
    # invented people for the test
    decomposed = unicodedata.normalize("NFD", "Zoë Ivanova")
    tables = {
        "source1": spark.createDataFrame([(1, "Anna Petrova", "anna@example.com", None)], SCHEMA),
        "source2": spark.createDataFrame([(7, "A. Petrova", " ANNA@example.com", date(1990, 1, 1))], SCHEMA),
        "warehouse": spark.createDataFrame([
            (3, "a. petrova ", None, date(1990, 1, 1)),    # joins through name and birthday
            (4, "Zoë Ivanova", None, date(1988, 8, 8)),
            (9, None, None, None),                          # no usable details: alone
        ], SCHEMA),
        "external": spark.createDataFrame([(2, decomposed, None, date(1988, 8, 8))], SCHEMA),
    }
    rows = {(r["source"], r["customer_id"]): (r["cluster_source"], r["cluster_customer_id"])
            for r in link_customer_identities(tables).collect()}
    assert rows[("source1", 1)] == rows[("source2", 7)] == rows[("warehouse", 3)] == ("source1", 1)
    assert rows[("warehouse", 4)] == rows[("external", 2)] == ("external", 2)
    assert rows[("warehouse", 9)] == ("warehouse", 9)


def test_unicode_forms_of_one_email_and_long_chains_link(spark):
    # invented people; neighbours in the chain share an e-mail and a name in turn
    rows = [(i, f"name {i // 2}", f"mail{(i + 1) // 2}@example.com", date(1990, 1, 1)) for i in range(300)]
    rows += [(1000, None, "rené@example.com", None), (1001, None, "rené@example.com", None)]
    found = link_customer_identities({"s": spark.createDataFrame(rows, SCHEMA)}).collect()
    assert {r.customer_id: r.cluster_customer_id for r in found} == dict.fromkeys(range(300), 0) | {1000: 1000, 1001: 1000}
