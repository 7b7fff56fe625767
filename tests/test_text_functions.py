from pyspark.sql import functions as F

from sievework.functions.text import (
    clean_text,
    coerce_integer,
    map_null_tokens,
    normalize_time,
    parse_crash_date,
    spelling_key,
    trim_whitespace,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_integer_coercion_accepts_numeric_text(spark):
    values = ["2010", "2010.0", "2.01e3", "2010.5", "+7", "007", "-1.9", ".5", "5.", " 2010.0 "]
    got = one_column(spark, values, lambda c: coerce_integer(trim_whitespace(c)))
    assert got == [2010, 2010, 2010, 2010, 7, 7, -1, 0, 5, 2010]


def test_integer_coercion_keeps_large_integers_exact(spark):
    got = one_column(spark, ["9007199254740993", "9223372036854775807"], coerce_integer)
    assert got == [9007199254740993, 9223372036854775807]


def test_integer_coercion_rejects_other_text(spark):
    values = ["abc", "", "1,000", "1_000", "0x10", "1d", "inf", "NaN", "1e400", "9223372036854775808", None, "20l0"]
    assert one_column(spark, values, coerce_integer) == [None] * len(values)


def test_trim_removes_python_whitespace_but_keeps_zero_width_space(spark):
    values = ["\ta\t", "\na\n", " a ", "　a ", "a​", "  ", "", None, " in ner "]
    assert one_column(spark, values, trim_whitespace) == ["a", "a", "a", "a", "a​", "", "", None, "in ner"]


def test_null_tokens_map_before_trimming(spark):
    values = ["N/A", " NA ", "   ", "NULL", "nan", "#N/A N/A", "", "value", None]
    assert one_column(spark, values, clean_text) == [None, "NA", "", None, None, None, None, "value", None]
    assert one_column(spark, ["<NA>", "-1.#IND", "none"], map_null_tokens) == [None, None, "none"]


def test_time_normalisation_valid(spark):
    values = ["18:7", "6:45:9", " 3:30 ", "0011:5", "00:00:00", "23:59", "4:04:40"]
    expected = ["18:07", "06:45:09", "03:30", "11:05", "00:00:00", "23:59", "04:04:40"]
    assert one_column(spark, values, normalize_time) == expected


def test_time_normalisation_invalid(spark):
    values = ["6:45 pm", "18.30", "0645", "24:15", "6:60", "6:45:61", "6:45:10:1", "6: 45", "-6:45", "six:45", "6:", ":45", "::",
              "٦:45", "18", "\t", "", None]
    assert one_column(spark, values, normalize_time) == [None] * len(values)


def test_crash_date_formats(spark):
    values = ["02/30/2025", "2/3/2025", "12/31/2024", "2025-02-28", "2025-2-28", "13/01/2024", "02/29/2024",
              " 1/1/2024 ", "NA", None, "2024/01/01"]
    got = [None if d is None else d.isoformat() for d in one_column(spark, values, parse_crash_date)]
    assert got == [None, "2025-02-03", "2024-12-31", "2025-02-28", None, None, "2024-02-29", "2024-01-01", None, None, None]


def test_spelling_key(spark):
    values = ['Big "Tamber" Trucks', "dorvik, inc", "Pélaire", "  ", "A-1"]
    assert one_column(spark, values, spelling_key) == ["BIGTAMBERTRUCKS", "DORVIKINC", "PÉLAIRE", "", "A1"]
