"""Column functions on small hand-written rows, including nulls and boundary values."""

from decimal import Decimal

from pyspark.sql import functions as F

from surco.functions import (
    array_element,
    choose_columns,
    classify_labels,
    completed,
    decimal_text,
    format_list,
    json_fields,
    override_by_range,
    parse_int_array,
    recode_yes_no,
    reconcile_answers,
    remap_codes,
    repair_values,
    replace_all,
    replace_first_newline,
    to_stored_decimal,
    week_start,
    wide_decimal,
)
from surco.plans.survey import CANONICAL_SEEDS, SEASON_BY_SEED_RANGE


def col(spark, rows, ddl, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_parse_int_array(spark):
    got = col(spark, [("{3,1,NULL}",), ("{}",), (None,), ("{7}",), ("{1,1}",)], "a string", parse_int_array("a"))
    assert got == [[3, 1, None], [], None, [7], [1, 1]]


def test_completed_either_version(spark):
    rows = [(1, None), (2, 1), (2, None), (None, None)]
    got = col(spark, rows, "resultado int, resultadost int", completed())
    assert got == [True, True, False, False]


def test_recode_yes_no(spark):
    assert col(spark, [(1,), (2,), (3,), (None,)], "a int", recode_yes_no("a")) == [True, False, None, None]


def test_classify_labels_exact(spark):
    groups = {"Mayor": ["Tiene más tierra"]}
    got = col(spark, [("Tiene más tierra",), ("TIENE MÁS TIERRA",), (None,)], "a string", classify_labels("a", groups, "Otro"))
    assert got == ["Mayor", "Otro", "Otro"]


def test_reconcile_answers(spark):
    rows = [(1, None), (None, 2), (1, 1), (1, 2), (None, None)]
    assert col(spark, rows, "a int, b int", reconcile_answers("a", "b")) == [1, 2, 1, 0, 0]


def test_array_element_past_end_is_null(spark):
    assert col(spark, [([1, 2],)], "a array<int>", array_element("a", 3)) == [None]


def test_season_override_and_seed_remap(spark):
    rows = [(9, 107), (None, 109), (1, 204), (1, 611), (7, 120), (2, 999)]
    df = spark.createDataFrame(rows, "season int, seed int").select(
        override_by_range("season", "seed", SEASON_BY_SEED_RANGE).alias("s"), remap_codes("seed", CANONICAL_SEEDS).alias("c")
    )
    assert [tuple(r) for r in df.collect()] == [(1, 109), (1, 103), (2, 104), (6, 103), (7, 120), (2, 999)]


def test_format_list(spark):
    got = col(spark, [([1, 2],), ([],), (None,), ([3, None, 4],)], "a array<int>", format_list("a"))
    assert got == ["[1, 2]", "[]", None, "[3, 4]"]


def test_repairs_whole_value_only(spark):
    repairs = {"PE�ASCO": "PEÑASCO"}
    got = col(spark, [("PE�ASCO",), ("pe�asco",), ("OTRO�",)], "a string", repair_values("a", repairs))
    assert got == ["PEÑASCO", "pe�asco", "OTRO�"]
    assert col(spark, [("OTRO�",)], "a string", replace_all("a", "�", "Ñ")) == ["OTROÑ"]


def test_replace_first_newline(spark):
    assert col(spark, [("a\nb\nc",), ("abc",)], "a string", replace_first_newline("a")) == ["a b\nc", "abc"]


def test_choose_columns(spark):
    rows = [(1, 5, 6), (None, 5, 6), (2, 5, None)]
    assert col(spark, rows, "f int, a int, b int", choose_columns("f", "a", "b")) == [5, 5, None]


def test_json_fields_as_text(spark):
    rows = [('{"Latitude":13.12345678,"Accuracy":"4.5"}',), ("{}",), (None,)]
    df = spark.createDataFrame(rows, "g string").select(json_fields("g", ["Latitude", "Accuracy", "Altitude"]).alias("j"))
    got = [tuple(r.j) if r.j is not None else None for r in df.collect()]
    assert got[0] == ("13.12345678", "4.5", None)
    assert got[1] == (None, None, None)
    assert got[2] is None


def test_decimal_rounding_and_overflow(spark):
    rows = [("999.9999994",), ("999.9999995",), ("-89.1234565",), ("abc",), (None,)]
    got = col(spark, rows, "a string", to_stored_decimal("a", 9, 6))
    assert got == [Decimal("999.999999"), None, Decimal("-89.123457"), None, None]
    assert col(spark, [(2.675,)], "a double", to_stored_decimal("a", 6, 2)) == [Decimal("2.68")]


def test_decimal_text(spark):
    rows = [(-999999999.0,), (1118.62,), (12500.0,)]
    assert col(spark, rows, "a double", decimal_text(wide_decimal("a"))) == ["-999999999", "1118.62", "12500"]


def test_week_start_is_monday(spark):
    import datetime as dt

    rows = [(dt.datetime(2026, 3, 4, 10, 0),), (dt.datetime(2026, 3, 2, 0, 0),), (None,)]
    got = col(spark, rows, "t timestamp_ntz", week_start("t"))
    assert got == [dt.date(2026, 3, 2), dt.date(2026, 3, 2), None]


def test_parse_then_explode_keeps_repeats_and_nulls(spark):
    df = spark.createDataFrame([("a", "{1,1,NULL}"), ("b", "{}"), ("c", None)], "k string, v string")
    rows = df.select("k", F.explode(parse_int_array("v")).alias("x")).collect()
    assert sorted((r.k, r.x if r.x is not None else -1) for r in rows) == [("a", -1), ("a", 1), ("a", 1)]


def test_replace_first_only_changes_the_first_match(spark):
    from surco.functions import replace_first

    df = spark.createDataFrame([("a.b.c",), ("none",), (None,), ("$x$",)], "s string")
    got = [r[0] for r in df.select(replace_first("s", ".", "\\$1")).collect()]
    assert got == ["a\\$1b.c", "none", None, "$x$"]
    got = [r[0] for r in df.select(replace_first("s", "$", "-")).collect()]
    assert got == ["a.b.c", "none", None, "-x$"]


def test_extract_year_and_fill_nulls(spark):
    import datetime as dt

    from surco.functions import extract_year
    from surco.operators.frames import fill_nulls

    df = spark.createDataFrame(
        [(dt.datetime(2025, 12, 31, 23, 0), None, float("nan"), "x"), (None, 2.0, None, None)],
        "t timestamp_ntz, a double, b double, s string",
    )
    out = fill_nulls(df.withColumn("y", extract_year("t")), {"a": 0.0, "b": 0.0, "s": "No Definido"})
    assert out.columns == ["t", "a", "b", "s", "y"]
    rows = [tuple(r)[1:] for r in out.collect()]
    assert rows[0][0] == 0.0 and rows[0][1] != rows[0][1] and rows[0][2:] == ("x", 2025)
    assert rows[1] == (2.0, 0.0, "No Definido", None)


def test_join_rosters_pairs_on_interview_or_plot(spark):
    from surco.operators.lookups import join_rosters

    seeds = spark.createDataFrame([("i", 1, 1, "s1"), ("i", 1, 1, "s2"), ("i", 1, 2, "s3"), ("j", 1, 1, "s4")], "id string, crop int, plot int, seed string")
    plots = spark.createDataFrame([("i", 1, 1, "p1"), ("i", 1, 2, "p2"), ("j", 2, 1, "p3")], "id string, crop int, plot int, place string")
    chosen = spark.createDataFrame([("i", 1), ("j", 1)], "id string, crop int")
    by_interview = join_rosters(seeds, plots, chosen, ["id", "crop"], path_depth=0)
    assert by_interview.count() == 6
    by_plot = join_rosters(seeds, plots, chosen, ["id", "crop"], path_depth=1)
    assert sorted((r.seed, r.place) for r in by_plot.collect()) == [("s1", "p1"), ("s2", "p1"), ("s3", "p2")]
