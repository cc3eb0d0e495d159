from cleanmart.queries import streams
from tests import brute_force as brute
from tests.helpers import assert_same_rows, records


def test_stream_load_facts(spark, data_dir):
    existing_facts = brute.table(data_dir, "dw_facts")
    result = streams.stream_load_facts(spark, data_dir)
    expected = brute.build_new_facts(
        brute.table(data_dir, "staged_orders"), existing_facts
    )
    assert_same_rows(result.drop("id", "customer_id"), expected)

    facts = records(result)
    ids = brute.get_column(facts, "id")
    assert len(set(ids)) == len(ids) and min(ids) > max(
        brute.get_column(existing_facts, "id")
    )
    customers = brute.table(data_dir, "dw_customers")
    existing_ids_by_name = brute.group_values_by_key(
        customers, "customer_name", "customer_id"
    )
    for name, customer_ids in brute.group_values_by_key(
        facts, "customer_name", "customer_id"
    ).items():
        assert set(customer_ids) == {min(existing_ids_by_name.get(name, customer_ids))}


def test_load_incrementally(spark, data_dir):
    feeds = [brute.table(data_dir, name) for name in ("web_orders", "catalog_orders")]
    master = brute.table(data_dir, "product_master")
    expected = []
    for year in sorted({row["received_at"].year for feed in feeds for row in feed}):
        history = [
            [row for row in feed if row["received_at"].year <= year] for feed in feeds
        ]
        new_facts = brute.build_new_facts(brute.integrate(*history, master), expected)
        expected += [{**fact, "load_year": year} for fact in new_facts]
    assert_same_rows(streams.load_incrementally(spark, data_dir), expected)
