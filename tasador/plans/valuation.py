"""What a property should cost and what it should earn, learned from the listings themselves.

Prices come from a linear model of their logarithm: every field shifts the
price by a share, and it grows with a power of the area. Missing and unseen
values have a place of their own, so every listing gets an estimate. Rents come
from the most similar rentals on offer.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word for each kind of property that shifts the price. Their values come from rule tables, so there are few.
LABELS = ["tipo_propiedad", "partido", "region", "ambientes", "estado", "cochera"]
AREAS = ["m2_totales", "m2_cubiertos"]
#: Keeps the weights of rare values near zero.
SHRINKAGE = 1e-4

#: Rentals are compared with a listing for sale if they agree in these.
MARKET = ["snapshot_date", "region", "partido", "tipo_propiedad"]


def held_out(url: Column) -> Column:
    """Whether a listing is kept from learning: three of sixteen, by its address, in all snapshots."""
    return F.substring(F.md5(url.cast("binary")), 1, 1).isin("0", "1", "2")


def _features(rows: DataFrame) -> DataFrame:
    """The model's inputs. Sales and rents share nothing: each has its own values of every label."""
    operation = F.coalesce("tipo_operacion", F.lit("-"))
    labels = {f"_{c}": F.concat_ws("|", operation, F.coalesce(F.col(c).cast("string"), F.lit("-"))) for c in LABELS}
    known = {f"_{c}_known": F.coalesce(F.col(c) > 0, F.lit(False)).cast("double") for c in AREAS}
    sizes = {f"_{c}": F.when(F.col(c) > 0, F.ln(F.col(c).cast("double"))).otherwise(0.0) for c in AREAS}
    years = F.coalesce(F.datediff("snapshot_date", F.lit("2024-01-01").cast("date")) / 365, F.lit(0.0))
    return rows.withColumns(labels | known | sizes | {"_years": years, "_price": F.ln(F.col("precio_usd").cast("double"))})


def estimate_prices(history: DataFrame) -> DataFrame:
    """An estimate for each priced row of the silver history, learned from those that aren't held out.

    ``es_prueba`` marks the held-out ones; their prices change no estimate.
    Estimates are rounded to cents, 0.01 at least. Without any row to learn
    from, all estimates are 1.
    """
    rows = _features(history.where("precio_usd > 0").withColumn("es_prueba", held_out(F.col("url"))))
    learning = rows.where("not es_prueba")
    if learning.isEmpty():
        estimated = rows.withColumn("_estimate", F.lit(0.0))
    else:
        names = [f"_{c}" for c in LABELS]
        numbers = [f"_{c}" for c in AREAS] + [f"_{c}_known" for c in AREAS] + ["_years"]
        steps = [
            StringIndexer(inputCols=names, outputCols=[f"{c}_at" for c in names], handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=[f"{c}_at" for c in names], outputCols=[f"{c}_is" for c in names], handleInvalid="keep"),
            VectorAssembler(inputCols=[f"{c}_is" for c in names] + numbers, outputCol="_all"),
            LinearRegression(featuresCol="_all", labelCol="_price", predictionCol="_estimate", regParam=SHRINKAGE, solver="normal"),
        ]
        estimated = Pipeline(stages=steps).fit(learning).transform(rows)
    price = F.greatest(F.round(F.exp("_estimate"), 2), F.lit(0.01))
    return estimated.select("snapshot_date", "url", "precio_usd", "es_prueba", price.alias("precio_estimado_usd"))


def yield_by_comparables(history: DataFrame, comparables: int = 10) -> DataFrame:
    """Expected rent and gross yearly yield of each listing for sale in the silver history.

    The rent is the median of the ``comparables`` rentals of the same snapshot,
    zone and property type that are nearest in total area; ties go to the
    first URL, then the lower price. Without any, rent and yield are NULL.

    They are looked up once for each area that occurs, among the rentals of the
    nearest areas on both sides. No more than ``comparables`` rentals of one
    area can count, so what is sorted for a market grows with its different
    areas and not with its listings.
    """
    priced = history.where("precio_usd > 0")
    sales = priced.where("tipo_operacion = 'venta'").select(*MARKET, "m2_totales", "url", "precio_usd")
    of_area = Window.partitionBy(*MARKET, "m2_totales").orderBy("url", "precio_usd")
    rentals = priced.where("tipo_operacion = 'alquiler'").withColumn("_place", F.row_number().over(of_area))
    offers = F.collect_list(F.struct("url", "precio_usd")).alias("_offers")
    areas = rentals.where(F.col("_place") <= comparables).groupBy(*MARKET, "m2_totales").agg(offers)
    areas = areas.withColumn("_rank", F.row_number().over(Window.partitionBy(*MARKET).orderBy("m2_totales")))

    asked = sales.select(*MARKET, "m2_totales", F.lit(0).alias("_rental")).distinct()
    both = asked.union(areas.select(*MARKET, "m2_totales", F.lit(1)))
    up_to = F.sum("_rental").over(Window.partitionBy(*MARKET).orderBy("m2_totales")).cast("int")  # with equal areas
    around = both.withColumn("_below", up_to).where("_rental = 0").select(
        *MARKET, "m2_totales", F.explode(F.sequence(F.col("_below") - (comparables - 1), F.col("_below") + comparables)).alias("_rank")
    )
    near = around.join(areas.withColumnRenamed("m2_totales", "_area"), [*MARKET, "_rank"]).select(
        *MARKET, "m2_totales", F.abs(F.col("_area") - F.col("m2_totales")).alias("_distance"), F.inline("_offers")
    )
    nearest = F.slice(F.sort_array(F.collect_list(F.struct("_distance", "url", "precio_usd"))), 1, comparables)
    rents = near.groupBy(*MARKET, "m2_totales").agg(nearest["precio_usd"].cast("array<double>").alias("_rents")).select(
        *MARKET, "m2_totales", F.sort_array("_rents").alias("_rents"), F.size("_rents").alias("_n")
    )
    middle = (F.expr("_rents[(_n - 1) div 2]") + F.expr("_rents[_n div 2]")) / 2
    found = sales.join(rents.withColumn("_rent", middle), [*MARKET, "m2_totales"], "left")
    return found.select(
        "snapshot_date", "url", "precio_usd", F.coalesce("_n", F.lit(0)).cast("long").alias("n_comparables"),
        F.col("_rent").alias("alquiler_estimado_usd"),
        (F.col("_rent") * 12 / F.col("precio_usd").cast("double") * 100).alias("yield_bruto_anual_pct"),
    )
