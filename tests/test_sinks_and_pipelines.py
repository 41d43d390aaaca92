"""Catalog sinks, result-table pipelines, in-place merges, commit logs and publishing."""

from __future__ import annotations

import glob
import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from bazaar.operators import rules
from bazaar.plans import pipeline, rule_jobs, topic_jobs
from bazaar.schemas import ENTITY_SCHEMAS, ENTITY_TOPICS, ORDERS, RESULT_TABLES
from bazaar.sources import tables, topics, upserts
from bazaar.sources.commits import process_new_messages
from bazaar.sources.files import load_datasets, read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _db() -> str:
    return f"t_{uuid.uuid4().hex[:8]}"


def test_append_matches_columns_by_name_and_rejects_extra(spark):
    db, loc = _db(), tempfile.mkdtemp()
    tables.ensure_database(spark, db, loc)
    spark.createDataFrame([(1, "a")], "id int, name string").write.saveAsTable(f"{db}.demo")
    tables.table_append(spark.createDataFrame([("b", 2)], "name string, id int"), f"{db}.demo")
    assert sorted(tuple(r) for r in tables.table_scan(spark, f"{db}.demo").collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(AnalysisException):
        tables.table_append(spark.createDataFrame([(3, "c", 1.0)], "id int, name string, x double"), f"{db}.demo")


def test_replace_sorted_replaces_and_sorts_each_file(spark):
    db, loc = _db(), tempfile.mkdtemp()
    tables.ensure_database(spark, db, loc)
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"))
    for _ in range(2):
        tables.replace_sorted(df, f"{db}.s", "k", path=f"{loc}/s", partitions=4)
    assert spark.table(f"{db}.s").count() == 1000
    ranges = []
    for f in sorted(glob.glob(f"{loc}/s/*.parquet")):
        ks = pq.read_table(f)["k"].to_pylist()
        if ks:
            assert ks == sorted(ks)
            ranges.append((ks[0], ks[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_external_csv_table_and_header_free_copy(spark):
    d = tempfile.mkdtemp()
    # Made-up customer lines, with a stray header row inside the data.
    with open(f"{d}/c.csv", "w") as fh:
        fh.write("customer_id,customer_city\nc1,x\ncustomer_id,customer_city\nc2,y\n,z\n")
    db = _db()
    tables.ensure_database(spark, db, tempfile.mkdtemp())
    ext = tables.external_text_table(spark, f"{db}.raw", "customer_id STRING, customer_city STRING", d)
    assert {r.customer_id for r in ext.collect()} == {"c1", "c2", None}  # neither header line is a row
    out = tables.ctas_drop_header_rows(spark, f"{db}.raw", f"{db}.clean", "customer_id", "customer_id",
                                       path=tempfile.mkdtemp() + "/clean")
    assert sorted(r.customer_id for r in out.collect()) == ["c1", "c2"]
    again = tables.ctas_drop_header_rows(spark, f"{db}.raw", f"{db}.clean", "customer_id", "customer_id")
    assert again.count() == 2


def test_topics_to_result_tables_rerun_replaces(spark, root):
    db, loc = _db(), tempfile.mkdtemp()
    first = {r.table_name: r.row_count for r in pipeline.topics_to_result_tables(spark, root, db, loc).collect()}
    second = {r.table_name: r.row_count for r in pipeline.topics_to_result_tables(spark, root, db, loc).collect()}
    assert first == second and list(first) == list(RESULT_TABLES)
    msgs = read_table(spark, root, "topic_messages")
    dec = {t: topics.decode_topic(msgs, t) for t in ("orders", "orderItems", "orderPayments")}
    want = pipeline.nine_rules(dec["orders"], dec["orderItems"], dec["orderPayments"], read_table(spark, root, "products"),
                               read_table(spark, root, "customers"), read_table(spark, root, "sellers"))
    assert first == {t: df.count() for t, df in want.items()}
    assert spark.table(f"{db}.customer_score_data").columns == ["customer_id", "window_start", "window_end", "Total_Order_Value"]


def test_clean_first_result_counts(spark, root):
    got = {r.table_name: r.row_count for r in pipeline.clean_first_result_tables(spark, root).collect()}
    d = load_datasets(spark, root)
    live = rules.filter_orders(d["shop_orders"])
    pays = d["order_payments"].distinct()
    assert got["filtered_orders"] == live.count()
    assert got["delivery_stat"] == rules.delivery_delay(live).count()
    assert got["credit_card_dscns"] == rules.payment_discount(pays, d["order_items"]).count()
    assert got["order_pymnts_dedup"] == rules.dedupe_payments(d["order_payments"]).count()


def test_rule_job_appends_to_its_table(spark, root):
    db = _db()
    n = rule_jobs.filter_orders(spark, root, database=db).count()
    rule_jobs.filter_orders(spark, root, database=db)
    assert spark.table(f"{db}.filtered_orders").count() == 2 * n


def test_in_place_merge_is_idempotent(spark, root):
    table = tempfile.mkdtemp() + "/orders"
    once = topic_jobs.merge_order_updates_in_place(spark, root, table).collect()
    twice = topic_jobs.merge_order_updates_in_place(spark, root, table).collect()
    pure = topic_jobs.merge_order_updates(spark, root).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice)) == sorted(map(tuple, pure))


def test_commit_log_resumes_after_last_read(spark, root):
    log, store = tempfile.mkdtemp() + "/commits", tempfile.mkdtemp()
    first = topic_jobs.resume_topic_read_committed(spark, root, log, store).count()
    second = topic_jobs.resume_topic_read_committed(spark, root, log, store).count()
    fact = read_table(spark, root, "topic_messages").filter(F.col("topic").isin("orders", "orderItems", "orderPayments"))
    assert first == fact.count() and second == 0


def test_a_stop_before_the_commit_skips_no_message(spark, root):
    log = tempfile.mkdtemp() + "/commits"
    messages = read_table(spark, root, "topic_messages").where("topic = 'orders'")
    seen = []

    def stopped(read):
        seen.append(read.count())
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        process_new_messages(messages, log, stopped)
    for _ in range(2):
        process_new_messages(messages, log, lambda read: seen.append(read.count()))
    assert seen == [messages.count()] * 2 + [0]


def test_a_merge_stopped_half_way_loses_and_doubles_nothing(spark, root):
    table = tempfile.mkdtemp() + "/orders"
    decoded = topics.decode_topic(read_table(spark, root, "topic_messages"), "orders")
    upserts.append_landed(read_table(spark, root, "shop_orders"), f"{table}/landed")
    upserts.append_changes(decoded.where("offset % 3 = 0"), f"{table}/changes", ORDERS)  # what the stopped run wrote
    merged = topic_jobs.merge_order_updates_in_place(spark, root, table)
    want = sorted(map(tuple, topic_jobs.merge_order_updates(spark, root).collect()))
    assert sorted(map(tuple, merged.collect())) == want
    upserts.compacted(spark, f"{table}/*", f"{table}-new", ORDERS, ["order_id"])
    assert spark.read.parquet(f"{table}-new").count() == len(want)
    assert sorted(map(tuple, upserts.current_rows(spark, f"{table}-new", ORDERS, ["order_id"]).collect())) == want


def test_landing_tables_created_only_if_absent(spark, root):
    db, loc = _db(), tempfile.mkdtemp()
    a = topic_jobs.write_landing_tables(spark, root, db, loc)["customers"].count()
    b = topic_jobs.write_landing_tables(spark, root, db, loc)["customers"].count()
    assert a == b > 0
    bad = topic_jobs.write_quarantine(spark, root, db, loc)
    assert bad.count() == topics.quarantine_bad_messages(read_table(spark, root, "topic_messages")).count()


def test_published_messages_decode_back_to_rows(spark, root):
    msgs = pipeline.publish_entities_to_topics(spark, root).cache()
    for name, schema in ENTITY_SCHEMAS.items():
        src = read_table(spark, root, name)
        mine = msgs.filter(F.col("topic") == ENTITY_TOPICS[name])
        assert mine.filter(F.col("key").isNotNull()).count() == 0
        back = topics.json_decode(mine, schema)
        trunc = src.select(*[
            F.timestamp_millis(F.floor(F.unix_micros(f.name) / 1000)).alias(f.name)
            if f.dataType.simpleString() == "timestamp" else F.col(f.name) for f in schema.fields
        ])
        assert back.exceptAll(trunc).count() == 0 and trunc.exceptAll(back).count() == 0
    msgs.unpersist()


def test_source_and_sink_jobs_keep_every_row(spark, root):
    from bazaar.plans import io_jobs

    customers = read_table(spark, root, "customers")
    landed = io_jobs.file_scan(spark, root).select(customers.columns)
    assert landed.exceptAll(customers).count() == 0 and landed.count() == customers.count()
    counts = {r.dataset: r.n_rows for r in io_jobs.load_datasets(spark, root).collect()}
    assert counts == {n: read_table(spark, root, n).count() for n in ENTITY_SCHEMAS}
    assert io_jobs.topic_publish(spark, root).count() == read_table(spark, root, "order_payments").count()
    live = rules.filter_orders(read_table(spark, root, "shop_orders"))
    appended = io_jobs.table_append(spark, root)
    assert appended.exceptAll(live).count() == 0 and live.exceptAll(appended).count() == 0
    lines = read_table(spark, root, "csv_lines").filter(F.col("file_name").startswith("landing/customers/"))
    raw = io_jobs.external_text_table(spark, root)
    clean = io_jobs.ctas_drop_header_rows(spark, root)
    text = F.trim(F.regexp_replace("line", "[\\x{FEFF}\\r]", ""))
    assert raw.count() == lines.where((text != "") & ~text.startswith('"customer_id"')).count()
    assert clean.filter(F.col("customer_id") == "customer_id").count() == 0
    assert clean.count() == raw.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != "customer_id")).count()


def test_append_to_a_v2_jdbc_catalog_matches_by_name(spark):
    # An in-memory embedded Derby database, private to this JVM, stands in for a warehouse catalog.
    cat = f"wh{uuid.uuid4().hex[:6]}"
    spark.conf.set(f"spark.sql.catalog.{cat}", "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    spark.conf.set(f"spark.sql.catalog.{cat}.url", f"jdbc:derby:memory:{cat};create=true")
    spark.conf.set(f"spark.sql.catalog.{cat}.driver", "org.apache.derby.jdbc.EmbeddedDriver")
    spark.sql(f"CREATE TABLE {cat}.APP.DEMO (ID INT, NAME STRING)")
    tables.table_append(spark.createDataFrame([("a", 1)], "NAME string, ID int"), f"{cat}.APP.DEMO")
    tables.table_append(spark.createDataFrame([(2, "b")], "ID int, NAME string"), f"{cat}.APP.DEMO")
    rows = sorted((r.ID, r.NAME) for r in spark.table(f"{cat}.APP.DEMO").collect())
    assert rows == [(1, "a"), (2, "b")]
    with pytest.raises(AnalysisException):
        tables.table_append(spark.createDataFrame([(3, "c", 1.0)], "ID int, NAME string, X double"), f"{cat}.APP.DEMO")
