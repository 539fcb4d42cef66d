"""Survey estimates and field-work reports.

Functions over warehouse tables take those tables as DataFrames, so they run
the same over a real store or over the plan of a first run.  All are
aggregations with map-side partial aggregation; distinct counts are planned
by Spark as two-level aggregations, so a hot producer or department does not
funnel its rows into one task.  Grand totals are scalar subqueries, never
cross joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surco.functions import completed, json_fields, repair_values, week_start, wide_decimal
from surco.operators.frames import newest_first
from surco.operators.integrity import TableContract
from surco.plans import tables as T

SUM_DECIMAL = "decimal(16,2)"
GPS_SENTINEL = -999999999


def _dept_of(headers: DataFrame) -> DataFrame:
    return headers.select("IdPortada", F.col("IdDeptoexplt").alias("IdDepto"))


def expected_area_by_crop_place(sowing: DataFrame) -> DataFrame:
    """Headline estimate: expected area and production by crop, department and season."""
    return sowing.groupBy("IdGrano", "IdDeptoexp", "IdEpoca").agg(
        F.sum("Area").cast(SUM_DECIMAL).alias("area"),
        F.sum("Produccion").cast(SUM_DECIMAL).alias("production"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("IdPortada").alias("interviews"),
    )


def expected_vs_previous_area(sowing: DataFrame, previous: DataFrame, headers: DataFrame) -> DataFrame:
    """Intention change: expected area against last cycle's, per crop and interview department."""
    dept = _dept_of(headers)
    exp = sowing.join(dept, "IdPortada").groupBy("IdGrano", "IdDepto").agg(F.sum("Area").alias("expected"))
    prev = previous.join(dept, "IdPortada").groupBy("IdGrano", "IdDepto").agg(F.sum("AreaCicloAnt").alias("previous"))
    both = exp.join(prev, ["IdGrano", "IdDepto"], "full_outer")
    expected = F.coalesce(F.col("expected"), F.lit(0)).cast(SUM_DECIMAL)
    previous_ = F.coalesce(F.col("previous"), F.lit(0)).cast(SUM_DECIMAL)
    return both.select(
        "IdGrano",
        "IdDepto",
        expected.alias("expected"),
        previous_.alias("previous"),
        F.when(previous_ != 0, expected.cast("double") / previous_.cast("double") - 1).alias("change"),
    )


def cause_group_counts(causes: DataFrame, cause_catalog: DataFrame, headers: DataFrame) -> DataFrame:
    """Interviews and cause mentions per department and cause group (more, less, same, other)."""
    rows = causes.join(cause_catalog.select("IdCausa", "TipoCausa"), "IdCausa").join(_dept_of(headers), "IdPortada")
    return rows.groupBy("IdDepto", "TipoCausa").agg(
        F.count_distinct("IdPortada").alias("interviews"), F.count(F.lit(1)).alias("mentions")
    )


def interview_analysis_table(stored: Callable[[TableContract], DataFrame]) -> DataFrame:
    """One readable row per interview: names for codes, areas summed by crop, and lists of labels.

    ``stored`` gives the rows of a warehouse table.  Every child table is brought to one row per
    interview before it joins, so that none multiplies another's rows.
    """
    crops = {"maiz": 1, "frijol": 2, "sorgo": 3, "arroz": 4}

    def areas(contract: TableContract, column: str, prefix: str) -> DataFrame:
        return stored(contract).groupBy("IdPortada").agg(
            *(F.sum(F.when(F.col("IdGrano") == code, F.col(column))).alias(f"{prefix}_{crop}") for crop, code in crops.items()))

    def labels(contract: TableContract, catalog: TableContract, key: str, kinds: dict[str, str | None]) -> DataFrame:
        # Interviews are brought together with their ids alone; the few labels join them afterwards.
        label = F.struct(key, F.col(catalog.names[1]).alias("label"))
        # A set of id and label: an id counts once, and two ids with one label count twice.
        offered = stored(catalog).agg(*(
            F.collect_set(label if kind is None else F.when(F.col("Tipo") == kind, label)).alias(name) for name, kind in kinds.items()))
        chosen = stored(contract).groupBy("IdPortada").agg(F.collect_set(key).alias("ids"))
        named = lambda c: F.array_sort(F.transform(F.filter(c, lambda x: F.array_contains("ids", x[key])), lambda x: x["label"])).alias(c)
        return chosen.crossJoin(offered).select("IdPortada", *map(named, kinds))

    kinds = {"insumos": "Insumos", "maquinaria": "Maquinaria y equipo", "practicas": "Practicas"}
    out = stored(T.PORTADA).select("IdPortada", "Anio", "IdFolio", "TipologiaProductor", "IdDeptoexplt", "IdMunicipioexp")
    for child in (
        areas(T.SIEMBRA, "Area", "area"),
        areas(T.COMPARA, "AreaCicloAnt", "anterior"),
        labels(T.CAUSA_SIEMBRA, T.CAUSAS, "IdCausa", {"causas": None}),
        labels(T.FONDOS, T.ORIGEN_CREDITO, "IdOrigenCredito", {"creditos": None}),
        labels(T.INSPRACTMAQ_SIEMBRA, T.INSPRACTMAQ, "IdInsPracMaq", kinds),
    ):
        out = out.join(child, "IdPortada", "left")
    out = (
        out.join(stored(T.DEPARTAMENTO).select(F.col("IdDepto").alias("IdDeptoexplt"), F.col("Departamento").alias("departamento")), "IdDeptoexplt", "left")
        .join(stored(T.MUNICIPIO).select(F.col("IdMunicipio").alias("IdMunicipioexp"), F.col("Municipio").alias("municipio")), "IdMunicipioexp", "left")
    )
    total = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(16,2)").alias(c)
    listed = lambda c: F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c)
    return out.select(
        "IdPortada", "Anio", "IdFolio", "TipologiaProductor", "departamento", "municipio",
        *(total(f"{prefix}_{crop}") for prefix in ("area", "anterior") for crop in crops),
        *map(listed, ("causas", "creditos", *kinds)))


def credit_source_shares(funding: DataFrame) -> DataFrame:
    """Share of funded interviews naming each credit source, and how many asked for credit."""
    # One pass counts each source and all of them; the few rows that come out share the total.
    counts = funding.rollup("IdOrigenCredito").agg(
        F.grouping("IdOrigenCredito").alias("is_total"),
        F.count_distinct("IdPortada").alias("interviews"),
        F.count_distinct(F.when(F.col("SolicitoCredito"), F.col("IdPortada"))).alias("solicited"),
    )
    total = F.max(F.when(F.col("is_total") == 1, F.col("interviews"))).over(Window.partitionBy())
    shares = counts.withColumn("share", F.col("interviews").cast("double") / total.cast("double")).where("is_total = 0")
    return shares.select("IdOrigenCredito", "interviews", "share", "solicited")


def remittance_by_country_band(funding: DataFrame) -> DataFrame:
    """Remittance receivers by sending country and band; each interview's investment counted once."""
    pairs = funding.where(F.col("RecibeRemesa")).select("IdPais", "IdIntervalo", "IdPortada", "InversionCredito").distinct()
    return pairs.groupBy("IdPais", "IdIntervalo").agg(
        F.count_distinct("IdPortada").alias("interviews"),
        F.sum("InversionCredito").cast("decimal(20,2)").alias("investment"),
    )


def resource_adoption_rates(resources: DataFrame, headers: DataFrame) -> DataFrame:
    """Share of each department's interviews using each input, machine or practice."""
    dept = _dept_of(headers)
    per_dept = dept.groupBy("IdDepto").agg(F.count(F.lit(1)).alias("headers"))
    users = resources.join(dept, "IdPortada").groupBy("IdDepto", "IdInsPracMaq").agg(
        F.count_distinct("IdPortada").alias("users")
    )
    return users.join(per_dept, "IdDepto").select(
        "IdDepto", "IdInsPracMaq", "users", "headers", (F.col("users") / F.col("headers")).cast("double").alias("rate")
    )


def seed_mix_by_crop(sowing: DataFrame) -> DataFrame:
    """Expected area by canonical seed within each crop, with the seed's share of the crop."""
    per_seed = sowing.groupBy("IdGrano", "IdSemilla").agg(F.sum("Area").cast(SUM_DECIMAL).alias("area"))
    crop_area = F.sum("area").over(Window.partitionBy("IdGrano"))
    return per_seed.select(
        "IdGrano",
        "IdSemilla",
        "area",
        F.when(crop_area != 0, F.col("area").cast("double") / crop_area.cast("double")).alias("share"),
    )


def package_seed_recipients(headers: DataFrame, sowing: DataFrame, package_seeds=(120, 121)) -> DataFrame:
    """Per department: headers, those saying they got the seed package, and planned package sowing."""
    per_dept = headers.groupBy(F.col("IdDeptoexplt").alias("IdDepto")).agg(
        F.count(F.lit(1)).alias("headers"), F.count_if(F.col("Recibepqtmag")).alias("said_yes")
    )
    pkg = sowing.where(F.col("IdSemilla").isin(list(package_seeds))).join(_dept_of(headers), "IdPortada")
    pkg = pkg.groupBy("IdDepto").agg(
        F.count_distinct("IdPortada").alias("with_package_rows"), F.sum("Area").alias("package_area")
    )
    return per_dept.join(pkg, "IdDepto", "left").select(
        "IdDepto",
        "headers",
        "said_yes",
        F.coalesce(F.col("with_package_rows"), F.lit(0)).cast("bigint").alias("with_package_rows"),
        F.coalesce(F.col("package_area"), F.lit(0)).cast(SUM_DECIMAL).alias("package_area"),
    )


def producer_typology_counts(producers: DataFrame) -> DataFrame:
    return producers.groupBy("IdDepto", "TipologiaProd").agg(F.count(F.lit(1)).alias("producers"))


def yield_by_crop_season(sowing: DataFrame) -> DataFrame:
    """Expected yield by crop and season over rows with a positive area and a production."""
    rows = sowing.where((F.col("Area") > 0) & F.col("Produccion").isNotNull())
    agg = rows.groupBy("IdGrano", "IdEpoca").agg(
        F.sum("Area").cast(SUM_DECIMAL).alias("area"),
        F.sum("Produccion").cast(SUM_DECIMAL).alias("production"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "IdGrano", "IdEpoca", "area", "production",
        (F.col("production").cast("double") / F.col("area").cast("double")).alias("yield"), "rows",
    )


def area_quantiles_by_crop(sowing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/90/99th percentiles of expected area per crop (rank error at most 1/accuracy)."""
    area = F.col("Area").cast("double")
    q = F.percentile_approx(area, [0.5, 0.9, 0.99], accuracy)
    agg = sowing.where(F.col("Area").isNotNull()).groupBy("IdGrano").agg(q.alias("q"), F.count(F.lit(1)).alias("rows"))
    return agg.select("IdGrano", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "rows")


# -- reports straight over the exports -------------------------------------------


def completion_rate_by_department_week(responses: DataFrame, department_repairs: dict) -> DataFrame:
    """Field-work progress per typed department and interview week, one vote per interview id.

    Each id takes the place and date of its latest export (nulls last, then the
    smallest department) and counts as completed if any export is; both come
    from one aggregation per id.
    """
    ts = F.col("fecha_entr")
    order = F.struct(
        ts.isNull().alias("n0"),
        newest_first(ts).alias("v0"),
        F.col("departamento").isNull().alias("n1"),
        F.col("departamento").alias("v1"),
        ts.alias("fecha_entr"),
        F.col("departamento").alias("departamento"),
    )
    ids = responses.groupBy("interview__id").agg(
        F.min(order).alias("best"), F.max(completed().cast("int")).alias("done")
    ).select("best.fecha_entr", "best.departamento", "done")
    grouped = ids.groupBy(
        week_start("fecha_entr").alias("week"), repair_values("departamento", department_repairs).alias("departamento")
    ).agg(F.count(F.lit(1)).alias("interviews"), F.sum("done").cast("bigint").alias("completed"))
    return grouped.select("week", "departamento", "interviews", "completed", (F.col("completed") / F.col("interviews")).cast("double").alias("rate"))


def approx_distinct_producers_by_department(responses: DataFrame, department_repairs: dict, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct producers per typed department, with exact interview counts."""
    return (
        responses.where(completed())
        .groupBy(repair_values("departamento", department_repairs).alias("departamento"))
        .agg(F.approx_count_distinct("folio", rsd).cast("double").alias("producers"), F.count(F.lit(1)).alias("interviews"))
    )


def answer_version_conflicts(responses: DataFrame) -> DataFrame:
    """How often the two versions of typology and respondent agree, conflict or are missing."""
    def outcome(a: str, b: str):
        a_, b_ = F.col(a), F.col(b)
        return (
            F.when(a_.isNull() & b_.isNull(), "both_null")
            .when(b_.isNull(), "first_only")
            .when(a_.isNull(), "second_only")
            .when(a_ == b_, "agree")
            .otherwise("conflict")
        )

    pairs = F.array(
        F.struct(F.lit("typology").alias("pair"), outcome("tipo_pro", "tipo_prost").alias("outcome")),
        F.struct(F.lit("respondent").alias("pair"), outcome("dirigida", "dirigidast").alias("outcome")),
    )
    rows = responses.where(completed()).select(F.inline(pairs))
    return rows.groupBy("pair", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def producer_interview_history(responses: DataFrame) -> DataFrame:
    """Per producer: completed interviews, distinct ids, first and last dates and the years seen."""
    return (
        responses.where(completed())
        .groupBy("folio")
        .agg(
            F.count(F.lit(1)).alias("interviews"),
            F.count_distinct("interview__id").alias("distinct_interviews"),
            F.min("fecha_entr").alias("first_seen"),
            F.max("fecha_entr").alias("last_seen"),
            F.array_sort(F.collect_set(F.year("fecha_entr"))).alias("years"),
        )
    )


def producers_with_many_places(responses: DataFrame) -> DataFrame:
    """Producers whose completed interviews name more than one (department, municipality) as typed."""
    return (
        responses.where(completed())
        .groupBy("folio")
        .agg(
            F.count_distinct(F.struct("departamento", "municipio")).alias("places"),
            F.count(F.lit(1)).alias("interviews"),
        )
        .where(F.col("places") >= 2)
    )


def gps_quality_by_department(responses: DataFrame, department_repairs: dict) -> DataFrame:
    """Per typed department: completed interviews without position, with sentinels, too high or without accuracy."""
    members = ["Altitude", "Latitude", "Longitude", "Accuracy"]
    g = responses.where(completed()).select(
        repair_values("departamento", department_repairs).alias("departamento"),
        F.col("geo_est"),
        json_fields("geo_est", members).alias("gps"),
    )
    vals = {m: wide_decimal(F.col(f"gps.{m}")) for m in members}
    sentinel = F.lit(GPS_SENTINEL).cast("decimal(38,12)")
    any_sentinel = F.lit(False)
    for m in members:
        any_sentinel = any_sentinel | F.coalesce(vals[m] == sentinel, F.lit(False))
    alt = F.round(vals["Altitude"], 6)
    return g.groupBy("departamento").agg(
        F.count(F.lit(1)).alias("interviews"),
        F.count_if(F.col("geo_est").isNull() | vals["Latitude"].isNull() | vals["Longitude"].isNull()).alias("no_position"),
        F.count_if(any_sentinel).alias("sentinel"),
        F.count_if(F.coalesce((vals["Altitude"] != sentinel) & (F.abs(alt) >= 1000), F.lit(False))).alias("altitude_overflow"),
        F.count_if(vals["Accuracy"].isNull()).alias("no_accuracy"),
    )




# Reference SQL (DuckDB) for producer_interview_history: completed rows per folio.
PRODUCER_HISTORY_ROWS = """
SELECT folio,
       COUNT(*) AS interviews,
       COUNT(DISTINCT interview__id) AS distinct_interviews,
       MIN(fecha_entr) AS first_seen,
       MAX(fecha_entr) AS last_seen,
       coalesce(list_sort(list_distinct(list(CAST(year(fecha_entr) AS INTEGER)) FILTER (WHERE fecha_entr IS NOT NULL))),
                []::INTEGER[]) AS years
FROM responses
WHERE coalesce(resultado = 1, false) OR coalesce(resultadost = 1, false)
GROUP BY folio
"""

# Reference SQL (DuckDB) for producers_with_many_places: places typed, null being a value.
PRODUCER_PLACES_ROWS = """
SELECT folio, COUNT(DISTINCT {'d': departamento, 'm': municipio}) AS places, COUNT(*) AS interviews
FROM responses
WHERE coalesce(resultado = 1, false) OR coalesce(resultadost = 1, false)
GROUP BY folio
HAVING COUNT(DISTINCT {'d': departamento, 'm': municipio}) >= 2
"""

# Reference SQL (DuckDB) for completion_rate_by_department_week: each id placed by its latest export.
COMPLETION_BY_WEEK_ROWS = """
WITH ranked AS (
    SELECT interview__id, departamento, fecha_entr,
           row_number() OVER (PARTITION BY interview__id
                              ORDER BY fecha_entr DESC NULLS LAST, departamento ASC NULLS LAST) AS rn
    FROM responses
), done AS (
    SELECT interview__id, bool_or(coalesce(resultado = 1, false) OR coalesce(resultadost = 1, false)) AS c
    FROM responses GROUP BY interview__id
), ids AS (
    SELECT r.departamento, r.fecha_entr, d.c FROM ranked r JOIN done d USING (interview__id) WHERE r.rn = 1
)
SELECT CAST(date_trunc('week', fecha_entr) AS DATE) AS week,
       CASE WHEN departamento = 'PE�ASCO' THEN 'PEÑASCO' ELSE departamento END AS departamento,
       COUNT(*) AS interviews,
       COUNT(*) FILTER (WHERE c) AS completed,
       CAST(COUNT(*) FILTER (WHERE c) AS DOUBLE) / COUNT(*) AS rate
FROM ids
GROUP BY ALL
"""

# Reference SQL (DuckDB) for answer_version_conflicts: both answer versions of two questions.
ANSWER_CONFLICT_ROWS = """
WITH c AS (
    SELECT * FROM responses WHERE coalesce(resultado = 1, false) OR coalesce(resultadost = 1, false)
), p AS (
    SELECT 'typology' AS pair, CAST(tipo_pro AS BIGINT) AS a, CAST(tipo_prost AS BIGINT) AS b FROM c
    UNION ALL
    SELECT 'respondent', CAST(dirigida AS BIGINT), CAST(dirigidast AS BIGINT) FROM c
)
SELECT pair,
       CASE WHEN a IS NULL AND b IS NULL THEN 'both_null' WHEN b IS NULL THEN 'first_only'
            WHEN a IS NULL THEN 'second_only' WHEN a = b THEN 'agree' ELSE 'conflict' END AS outcome,
       COUNT(*) AS rows
FROM p
GROUP BY ALL
"""
