"""Column rules on hand-written raw values, odd ones included."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tasador.functions import listing as L
from tasador.functions.hashing import row_hash
from tasador.functions.parsing import parse_date_or, parse_double, parse_int, parse_unsigned_decimal


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def two_col(spark, pairs, expr):
    df = spark.createDataFrame(pairs, "a string, b string")
    return [r[0] for r in df.select(expr(F.col("a"), F.col("b"))).collect()]


def test_parse_double_syntax(spark):
    got = one_col(spark, [" 5 ", "1e3", ".5", "-5", "+3", "5.", "12d", "1,5", "1.250.000", "Infinity", "65 m2", None], parse_double)
    assert got == [5.0, 1000.0, 0.5, -5.0, 3.0, 5.0, None, None, None, None, None, None]
    nan = one_col(spark, ["NaN"], parse_double)[0]
    assert nan != nan


def test_parse_int_and_unsigned(spark):
    assert one_col(spark, ["0", " 150 ", "-1", "5.0", "nueva", "40 años", None], parse_int) == [0, 150, -1, None, None, None, None]
    assert one_col(spark, ["12", "12.5", "12.", "-3", "1e3", " 7", "NaN"], parse_unsigned_decimal) == [12.0, 12.5, None, None, None, None, None]


def test_usd_price(spark):
    pairs = [("152000", "ARS"), ("38", "ARS"), ("1520", "dollars"), ("99.999", "USD"), ("0", "USD"),
             ("-5", "USD"), ("1,5", "USD"), (None, "USD"), ("100", None), ("100", "Pesos")]
    got = two_col(spark, pairs, lambda a, b: L.usd_price(a, b, 1520.0))
    assert got == [100.0, 0.03, 1.0, 100.0, None, None, None, None, 100.0, 0.07]


def test_usd_fees(spark):
    pairs = [("15200", "ARS"), ("15200", "USD"), (None, "USD"), ("n/a", "ARS"), ("-1", "USD"), ("sin expensas", None)]
    assert two_col(spark, pairs, lambda a, b: L.usd_fees(a, b, 1520.0)) == [10.0, 15200.0, 0.0, 0.0, 0.0, 0.0]


def test_rooms_bucket(spark):
    vals = ["2.5", "9.5", "10", "20", "0.9", "21", "x", None, "2.0", " 3 ", "1", "monoambiente", "3 amb", "0"]
    exp = ["3", "10", "10+", "10+", "No Especificado", "No Especificado", "No Especificado", "No Especificado",
           "2", "3", "1", "No Especificado", "No Especificado", "No Especificado"]
    assert one_col(spark, vals, L.rooms_bucket) == exp


def test_area(spark):
    vals = ["1.005", "s/d", "12345678901234", "-3", "65 m2", "0", " 88.5 "]
    assert one_col(spark, vals, L.area_m2) == [Decimal("1.01"), None, None, Decimal("-3.00"), None, Decimal("0.00"), Decimal("88.50")]


def test_age(spark):
    vals = ["0", "150", "151", "-1", "5.0", None, "1900", "a estrenar", " 7 "]
    assert one_col(spark, vals, L.age_years) == [0, 150, 999, 999, 999, 999, 999, 999, 7]


def test_garage(spark):
    vals = ["tiene", "1", "TRUE", "true", "Tiene", "2", None, "si", "False", "0"]
    assert one_col(spark, vals, L.garage_flag) == [True, True, True, True, False, False, False, False, False, False]


def test_condition(spark):
    vals = ["NUEVO", "reciclado", " bueno", "bueno ", "regular", None, "Estándar", "muy  bueno", "Muy Bueno", "IMPECABLE"]
    exp = ["A Estrenar", "A Refaccionar", "No Especificado", "No Especificado", "No Especificado",
           "No Especificado", "No Especificado", "No Especificado", "Muy Bueno", "Excelente"]
    assert one_col(spark, vals, L.condition_label) == exp


def test_publication_date(spark):
    run = date(2025, 2, 1)
    vals = ["2021-03-04 10:00:00", "2021-03", "04/03/2021", None, "2024-13-01", "ayer", "", "2024", " 2024-1-5 ",
            "2024-03-05T10:00", "+2024-01-01", "12345-01-01", "2024-02-30"]
    exp = [date(2021, 3, 4), date(2021, 3, 1), run, run, run, run, run, date(2024, 1, 1), date(2024, 1, 5),
           date(2024, 3, 5), run, run, run]
    assert one_col(spark, vals, lambda c: parse_date_or(c, run)) == exp


def test_zone_rules(spark):
    vals = ["oeste-castelar", "tigre", "oeste-morón", "caballito", "norte-pilar-capital", None, "",
            "sur-lomas-de-zamora", "bs.as. g.b.a. zona norte, san isidro", "córdoba capital"]
    got = one_col(spark, vals, lambda c: F.struct(L.district(c), L.region(c)))
    assert [tuple(r) for r in got] == [
        ("moron", "gba zona oeste"), ("tigre", "no especifica"), ("no especifica", "gba zona oeste"),
        ("capital federal", "capital federal"), ("capital federal", "capital federal"),
        ("no especifica", "no especifica"), ("no especifica", "no especifica"),
        ("lomas de zamora", "gba zona sur"), ("san isidro", "gba zona norte"),
        ("capital federal", "capital federal"),
    ]


def test_admissibility(spark):
    rows = [("http://x", "venta", "USD"), (None, "venta", "USD"), ("https://x", "Venta", "USD"),
            ("https://x", "venta", "EUR"), ("https://x", "venta", "U$S"), ("https://x", "venta", "dólares"),
            ("https://x", "venta", None), ("https://x", "venta", "US$"), ("https://x", "alquiler", "Pesos"),
            ("https://x", " venta ", "USD")]
    df = spark.createDataFrame(rows, "u string, o string, m string")
    got = [tuple(r) for r in df.select(
        L.admissible(F.col("u"), F.col("o"), F.col("m")), L.rejection_reason(F.col("u"), F.col("o"), F.col("m"))
    ).collect()]
    assert got == [(False, "url"), (False, "url"), (False, "operacion"), (False, "moneda"), (False, "moneda"),
                   (False, "moneda"), (False, "moneda"), (True, None), (True, None), (False, "operacion")]


def test_row_hash(spark):
    import hashlib

    df = spark.createDataFrame([("u", Decimal("7.00")), ("https://x.example/1", Decimal("1234567.50"))], "url string, p decimal(15,2)")
    got = [r[0] for r in df.select(row_hash(F.col("url"), F.col("p"))).collect()]
    assert got == [hashlib.md5(b"u|7.00").hexdigest(), hashlib.md5(b"https://x.example/1|1234567.50").hexdigest()]


def test_impute_out_of_range(spark):
    from tasador.functions.parsing import impute_out_of_range

    got = one_col(spark, [0, 150, 151, -1, None], lambda c: impute_out_of_range(c, 0, 150, 999), "int")
    assert got == [0, 150, 999, 999, 999]


def test_time_may_follow_a_full_date_only(spark):
    from datetime import date

    from pyspark.sql import functions as F

    from tasador.functions.parsing import parse_date_or

    run = date(2025, 2, 1)
    cases = {"2024-03 10:00": run, "2024 foo": run, "2024-03-05 x": date(2024, 3, 5), "2024-3": date(2024, 3, 1),
             "2024": date(2024, 1, 1), "2024-03-05T10": date(2024, 3, 5), "2024-03-05x": run, "2024-13-01": run}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_date_or("t", run).alias("d"))
    assert {r["t"]: r["d"] for r in rows.collect()} == cases
