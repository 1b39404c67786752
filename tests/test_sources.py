"""Round trips through files and the catalog. Text rows are made up for the test."""

import io
import os
import tempfile
import zipfile

import pytest

from ordermart.sources.archives import safe_member_path, unpack_archives
from ordermart.sources.catalog import (
    publish_views,
    register_raw_tables,
    upsert_by_key,
    write_partitioned,
    write_tables,
)
from ordermart.sources.csv import load_raw, read_raw_csv
from ordermart.operators.quality import tables_present
from ordermart.sources.raw import RAW_TABLES, read_raw_tables

TRICKY = (
    "\ufeffreview_id,order_id,review_score,review_comment_title,review_comment_message,"
    "review_creation_date,review_answer_timestamp\r\n"
    'r1,o1,5,,"ótimo, ""recomendo""\r\nchegou rápido 😀",2024-01-02 00:00:00,2024-01-03 10:11:12\r\n'
    'r2,o2,,"",  espaços  ,2024-03-10 00:00:00,2024-03-10 02:30:00\r\n'
    'r3,o3,1,"FIM\\",barra\\,2024-03-11 00:00:00,2024-03-12 00:00:00\r\n'
)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ordermart-src-")


def test_read_raw_csv_keeps_text_exactly(spark, scratch):
    path = os.path.join(scratch, "reviews.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(TRICKY)
    rows = read_raw_csv(spark, path).orderBy("review_id").collect()
    assert rows[0]["review_id"] == "r1"
    assert rows[0]["review_comment_message"] == 'ótimo, "recomendo"\r\nchegou rápido 😀'
    assert rows[0]["review_comment_title"] is None
    assert rows[1]["review_score"] is None and rows[1]["review_comment_title"] is None
    assert rows[1]["review_comment_message"] == "  espaços  "
    assert rows[2]["review_comment_title"] == "FIM\\"
    typed = read_raw_csv(spark, path, infer=True)
    assert dict(typed.dtypes)["review_score"] == "int"
    assert dict(typed.dtypes)["review_creation_date"] == "timestamp_ntz"


def test_load_raw_checks_manifest_first(spark, scratch, sf01):
    raw = read_raw_tables(spark, sf01)
    for name in ("raw_sellers", "raw_product_category_translation"):
        raw[name].coalesce(1).write.option("header", True).csv(f"{scratch}/{name}.csv")
    manifest = {"raw_sellers.csv": "raw_sellers",
                "raw_product_category_translation.csv": "raw_product_category_translation"}
    audit = {r["table_name"]: r["row_count"] for r in load_raw(spark, scratch, manifest, "rawtest").collect()}
    assert audit == {"raw_sellers": raw["raw_sellers"].count(),
                     "raw_product_category_translation": 70}
    stored = spark.table("rawtest.raw_sellers")
    assert dict(stored.dtypes)["seller_zip_code_prefix"] == "string"
    again = {r["table_name"]: r["row_count"] for r in load_raw(spark, scratch, manifest, "rawtest").collect()}
    assert again == audit
    with pytest.raises(FileNotFoundError, match="missing.csv"):
        load_raw(spark, scratch, {**manifest, "missing.csv": "raw_orders"}, "rawtest")


def test_member_paths_that_escape_are_rejected():
    assert safe_member_path("a/b.csv") == "a/b.csv"
    for bad in ("../x.csv", "/etc/passwd", "a/../../x.csv", "C:/x.csv", "dir/"):
        assert safe_member_path(bad) is None


def test_unpack_archives(spark, scratch):
    zips = os.path.join(scratch, "zips")
    os.makedirs(zips)
    for name in ("drop1", "drop2"):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr("orders.csv", f"order_id\n{name}\n")
            # Made up for the test: a member path that tries to escape the output folder.
            zf.writestr("../evil.csv", "x\n")
        with open(os.path.join(zips, f"{name}.zip"), "wb") as f:
            f.write(buf.getvalue())
    out = os.path.join(scratch, "out")
    got = {(r["archive"].rsplit("/", 1)[-1], r["member"], r["status"])
           for r in unpack_archives(spark, f"{zips}/*.zip", out).collect()}
    assert got == {("drop1.zip", "orders.csv", "written"), ("drop1.zip", "../evil.csv", "rejected"),
                   ("drop2.zip", "orders.csv", "written"), ("drop2.zip", "../evil.csv", "rejected")}
    assert open(os.path.join(out, "drop1", "orders.csv")).read() == "order_id\ndrop1\n"
    assert not os.path.exists(os.path.join(scratch, "evil.csv"))


def test_catalog_round_trips(spark, sf01):
    register_raw_tables(spark, sf01, "rawcat")
    present = {r["table_name"]: r["present"] for r in
               tables_present(spark, "rawcat", list(RAW_TABLES) + ["nope"]).collect()}
    assert all(present[t] for t in RAW_TABLES) and not present["nope"]
    df = spark.table("rawcat.raw_sellers")
    counts = {r["table_name"]: r["row_count"] for r in write_tables(spark, {"t": df}, "martstest").collect()}
    counts2 = {r["table_name"]: r["row_count"] for r in write_tables(spark, {"t": df}, "martstest").collect()}
    assert counts == counts2 == {"t": df.count()}
    views = {r["view_name"]: r["row_count"] for r in publish_views(spark, {"v_sellers": df}).collect()}
    assert views == {"v_sellers": df.count()}
    assert spark.sql("SELECT COUNT(*) FROM v_sellers").first()[0] == df.count()


def test_partitioned_write_replaces_partitions(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "k string, p int")
    first = {r["p"]: r["row_count"] for r in write_partitioned(spark, df, "parttest", "t", "p").collect()}
    assert first == {1: 2, 2: 1}
    second = {r["p"]: r["row_count"] for r in
              write_partitioned(spark, df.where("p = 2"), "parttest", "t", "p").collect()}
    assert second == {2: 1}


def test_upsert_updates_and_inserts(spark):
    schema = "order_id string, status string, month int, seen int"
    spark.sql("DROP TABLE IF EXISTS upserttest.orders")
    first = spark.createDataFrame([("o1", "shipped", 1, 1), ("o2", "shipped", 1, 1),
                                   ("o3", "created", 2, 1)], schema)
    upsert_by_key(spark, first, "upserttest", "orders", "order_id", "month", ["seen"])
    second = spark.createDataFrame([("o1", "delivered", 1, 2), ("o1", "delivered", 1, 2),
                                    ("o2", "shipped", 1, 1), ("o4", "created", 3, 1),
                                    ("o4", "approved", 3, 2)], schema)
    summary = upsert_by_key(spark, second, "upserttest", "orders", "order_id", "month",
                            ["seen"]).first()
    assert (summary["inserted"], summary["updated"], summary["unchanged"]) == (1, 1, 1)
    got = sorted(tuple(r) for r in spark.table("upserttest.orders")
                 .select("order_id", "status", "month").collect())
    assert got == [("o1", "delivered", 1), ("o2", "shipped", 1), ("o3", "created", 2),
                   ("o4", "approved", 3)]


def test_archives_of_one_name_stay_apart(spark, tmp_path):
    for drop in ("01", "02"):
        (tmp_path / "drops" / drop).mkdir(parents=True)
        with zipfile.ZipFile(tmp_path / "drops" / drop / "daily.zip", "w") as archive:
            archive.writestr("rows.csv", f"drop\n{drop}\n")
    rows = unpack_archives(spark, f"{tmp_path}/drops/*/*.zip", str(tmp_path / "out")).collect()
    assert sorted(open(r.path).read() for r in rows) == ["drop\n01\n", "drop\n02\n"]


def test_upsert_moves_a_key_out_of_its_last_partition(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS upserttest")
    spark.sql("DROP TABLE IF EXISTS upserttest.moved")
    schema = "order_id string, month string, seen int"
    for rows in ([("a", "2024-01", 1), ("b", "2024-02", 1)], [("a", "2024-02", 2)]):
        upsert_by_key(spark, spark.createDataFrame(rows, schema), "upserttest", "moved", "order_id", "month", ["seen"])
    got = sorted(tuple(r) for r in spark.table("upserttest.moved").select("order_id", "month").collect())
    assert got == [("a", "2024-02"), ("b", "2024-02")]


def test_an_unclosed_quote_fails_the_read(spark, tmp_path):
    # Deliberately broken text, made up for the test.
    (tmp_path / "last.csv").write_text('a,b\n1,"open\n2,x\n3,y\n')
    with pytest.raises(ValueError, match="last.csv"):
        read_raw_csv(spark, str(tmp_path / "last.csv"))
    (tmp_path / "two.csv").write_text('a,b\n1,"open\n2,"open again\n3,y\n')
    with pytest.raises(Exception, match="(?i)malformed|quote"):
        read_raw_csv(spark, str(tmp_path / "two.csv")).collect()


def test_files_of_one_drop_may_end_lines_differently(spark, tmp_path):
    (tmp_path / "unix.csv").write_bytes(b'a,b\n1,"x\ny"\n')
    (tmp_path / "windows.csv").write_bytes(b'a,b\r\n2,"x\r\ny"\r\n')
    rows = sorted(tuple(r) for r in read_raw_csv(spark, str(tmp_path)).collect())
    assert rows == [("1", "x\ny"), ("2", "x\r\ny")]


def test_a_stopped_write_keeps_the_table_and_blocks_nothing(spark):
    good = spark.range(3)
    write_tables(spark, {"kept": good}, "stoptest")
    failing = spark.range(5).selectExpr("IF(id = 4, raise_error('stopped'), id) AS id")
    with pytest.raises(Exception, match="stopped"):
        write_tables(spark, {"kept": failing}, "stoptest")
    assert spark.table("stoptest.kept").count() == 3
    folder = spark.catalog.getDatabase("stoptest").locationUri
    spark.range(1).write.parquet(f"{folder}/fresh")
    write_tables(spark, {"kept": spark.range(7), "fresh": good}, "stoptest")
    assert (spark.table("stoptest.kept").count(), spark.table("stoptest.fresh").count()) == (7, 3)


def test_registering_leaves_loaded_tables_alone(spark, sf01):
    write_tables(spark, {"raw_sellers": spark.createDataFrame([("s1",)], "seller_id string")}, "loadedtest")
    register_raw_tables(spark, sf01, "loadedtest")
    assert [r[0] for r in spark.table("loadedtest.raw_sellers").collect()] == ["s1"]


def test_upsert_empties_the_partition_of_rows_without_one(spark):
    schema = "order_id string, month string, seen int"
    spark.sql("CREATE DATABASE IF NOT EXISTS upserttest")
    spark.sql("DROP TABLE IF EXISTS upserttest.undated")
    for rows in ([("a", None, 1), ("b", "2024-02", 1)], [("a", "2024-02", 2)]):
        upsert_by_key(spark, spark.createDataFrame(rows, schema), "upserttest", "undated", "order_id", "month", ["seen"])
    got = sorted(tuple(r) for r in spark.table("upserttest.undated").select("order_id", "month").collect())
    assert got == [("a", "2024-02"), ("b", "2024-02")]


def test_tasks_share_a_large_csv_file(spark, tmp_path):
    rows = [(str(n), f'a "quoted", {n}') for n in range(5000)]
    plain, broken = tmp_path / "plain.csv", tmp_path / "broken.csv"
    body = "".join('{},"{}"\r\n'.format(k, v.replace('"', '""')) for k, v in rows)
    plain.write_bytes(f"k,v\r\n{body}".encode())
    broken.write_bytes(f'k,v\r\n{body}x,"two\r\nlines"\r\n'.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        shared = read_raw_csv(spark, str(plain))
        assert shared.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, shared.collect())) == sorted(rows)
        assert sorted(map(tuple, read_raw_csv(spark, str(broken)).collect())) == sorted([*rows, ("x", "two\r\nlines")])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_tasks_share_a_csv_file_with_line_breaks_in_fields(spark, tmp_path):
    # Made up for the test: fields of one to many lines, some longer than the part of a task.
    rows = [(str(n), "\r\n".join(f'line {i}, "{n}"' for i in range(n % 7 + 1))) for n in range(3000)]
    rows[1500] = ("1500", "a\r\n" * 12000 + "z")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        for end in ("\n", "\r\n"):
            path = tmp_path / f"lines{len(end)}.csv"
            body = "".join('{},"{}"{}'.format(k, v.replace('"', '""'), end) for k, v in rows)
            path.write_bytes(f"k,v{end}{body}".encode())
            shared = read_raw_csv(spark, str(path))
            assert shared.rdd.getNumPartitions() > 10
            assert sorted(map(tuple, shared.collect())) == sorted(rows)
            typed = read_raw_csv(spark, str(path), infer=True)
            assert typed.dtypes == [("k", "int"), ("v", "string")] and typed.count() == len(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
