"""Each check kind must catch bad rows, not just return zero. Rows are made up."""

import datetime as dt

from ordermart.operators import quality
from ordermart.operators.quality import Check


def verdicts(df):
    return {(r["table_name"], r["column_name"], r["check_name"]): (r["failures"], r["passed"])
            for r in df.collect()}


def test_row_level_checks_count_failures(spark):
    df = spark.createDataFrame(
        [("a", "delivered", 5.0), ("a", "Delivered", 0.0), (None, "delivered ", -1.0),
         ("b", None, None)],
        "k string, status string, price double",
    )
    checks = [
        Check("t", "k", "not_null"),
        Check("t", "status", "accepted_values", ("delivered", "shipped")),
        Check("t", "price", "positive"),
        Check("t", "k", "no_duplicates"),
        Check("t", None, "row_count", minimum=4, inclusive=False),
        Check("t", None, "row_count", minimum=4, inclusive=True),
    ]
    got = quality.row_level_checks(df, checks).collect()
    assert [r["failures"] for r in got] == [1, 2, 2, 2, 1, 0]
    assert [r["passed"] for r in got] == [False, False, False, False, False, True]


def test_unique_counts_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("b",), ("c",), (None,), (None,)],
                               "k string")
    v = verdicts(quality.unique_check(df, Check("t", "k", "unique")))
    assert v[("t", "k", "unique")] == (2, False)


def test_sorted_check_reads_delivered_order(spark):
    months = [dt.date(2024, m, 1) for m in (1, 2, 3, 4, 5, 6)]
    ok = spark.createDataFrame([(m,) for m in months], "m date").repartition(3).orderBy("m")
    assert verdicts(quality.sorted_check(ok, Check("t", "m", "sorted")))[("t", "m", "sorted")] == (0, True)
    shuffled = [months[i] for i in (0, 2, 1, 3, 5, 4)]
    bad = spark.createDataFrame([(m,) for m in shuffled], "m date").coalesce(1)
    assert verdicts(quality.sorted_check(bad, Check("t", "m", "sorted")))[("t", "m", "sorted")] == (2, False)


def test_sorted_check_compares_across_partitions(spark):
    two = spark.sparkContext.parallelize([(3,), (4,), (1,), (2,)], 2).toDF("v int")
    assert two.rdd.getNumPartitions() == 2
    got = verdicts(quality.sorted_check(two, Check("t", "v", "sorted")))
    assert got[("t", "v", "sorted")] == (1, False)


def test_required_values(spark):
    df = spark.createDataFrame([("boleto",), ("voucher",), ("Boleto",)], "t string")
    got = {r["value"]: r["present"] for r in
           quality.required_values_present(df, "t", ["boleto", "voucher", "debit_card"]).collect()}
    assert got == {"boleto": True, "voucher": True, "debit_card": False}
    v = verdicts(quality.required_values_check(
        df, Check("m", "t", "required_values", ("boleto", "debit_card", "credit_card"))))
    assert v[("m", "t", "required_values")] == (2, False)


def test_run_checks_evaluates_all_even_when_some_fail(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    checks = [Check("t", "k", "not_null"), Check("t", "k", "unique"),
              Check("t", "k", "no_duplicates", suite="test")]
    got = quality.run_checks(spark, {"t": df}, checks).collect()
    assert len(got) == 3
    assert {r["suite"] for r in got} == {"declared", "test"}
    assert all(not r["passed"] for r in got)


def test_full_suite_has_76_checks():
    from ordermart.plans.checks import declared_checks, test_checks

    assert len(declared_checks()) == 54
    assert len(test_checks()) == 22


def test_single_checks(spark):
    df = spark.createDataFrame([(1, "a"), (0, "a"), (None, "b")], "v int, k string")
    assert quality.check_not_null(df, "v").first()["failures"] == 1
    assert quality.check_unique(df, "k").first()["failures"] == 1
    assert quality.check_accepted_values(df, "k", ["a"]).first()["failures"] == 1
    assert quality.check_row_count(df, 3).first()["failures"] == 1
    assert quality.check_row_count(df, 3, inclusive=True).first()["failures"] == 0
    assert quality.check_positive(df, "v").first()["failures"] == 1
    assert quality.check_no_duplicates(df, "k").first()["failures"] == 1
    assert quality.check_required_values(df, "k", ["a", "z"]).first()["failures"] == 1
    assert quality.check_sorted(df.coalesce(1), "v").first()["failures"] == 1
    assert quality.check_tables_exist(spark, "no_such_schema", ["t"]).first()["failures"] == 1


def test_grouped_checks_equal_separate_checks(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", -1.0), ("b", None), (None, 2.0), ("Z", 0.0), ("c", 3.0)],
        "k string, v double",
    )
    unique = Check("t", "k", "unique")
    row = [
        Check("t", "k", "not_null"), Check("t", "v", "not_null"), Check("t", "v", "positive"),
        Check("t", None, "row_count", minimum=6, inclusive=True),
        Check("t", None, "row_count", minimum=6, inclusive=False),
        Check("t", "k", "accepted_values", ("a", "b", "c")), Check("t", "k", "no_duplicates"),
    ]
    folded = verdicts(quality.grouped_checks(df, row, unique))
    separate = verdicts(quality.row_level_checks(df, row))
    separate.update(verdicts(quality.unique_check(df, unique)))
    assert folded == separate
    empty = df.where("false")
    assert verdicts(quality.grouped_checks(empty, row, unique)) == {
        **verdicts(quality.row_level_checks(empty, row)),
        **verdicts(quality.unique_check(empty, unique)),
    }
