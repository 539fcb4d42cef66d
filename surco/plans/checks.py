"""Data-quality checks over the raw exports and the load batches.

Each check aggregates the large side first (map-side partial aggregation)
and only then joins the small code lists, so the joins see one row per
distinct value instead of one per interview.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surco.functions import array_element, completed, parse_int_array, repair_values
from surco.operators.frames import union_all
from surco.plans.survey import (
    CANONICAL_SEEDS,
    CROP_SUFFIX,
    CURRENT_QUESTIONNAIRE,
    PREVIOUS_QUESTIONNAIRE,
    SEASON_BY_SEED_RANGE,
    SurveyConfig,
)
from surco.sources.catalogs import option_catalogs
from surco.sources.exports import Exports
from surco.sources.schemas import CROP_ROSTERS

# Answer column -> code list it is checked against.  Option lists come from the
# current questionnaire, the others from the static catalogs.
OPTION_QUESTIONS = [
    ("resul", "cause"),
    ("insumos", "input"),
    ("practicas", "practice"),
    ("equipo_y_maquinaria", "machine"),
    ("otros_robros", "activity"),
    ("pais", "country"),
]
STATIC_QUESTIONS = [
    ("lcredito", "credit_source"),
    ("porc_rem", "remittance_band"),
    ("tipo_cul", "crop"),
    ("expec", "crop"),
]
SCALAR_QUESTIONS = {"pais", "porc_rem"}


def answer_lists(exports: Exports, config: SurveyConfig) -> DataFrame:
    """Every code list an answer is checked against: ``list_name, code, label``."""
    option_names = sorted({lst for _, lst in OPTION_QUESTIONS})
    scopes = [(name, config.questionnaire, config.categories[name]) for name in option_names]
    opts = option_catalogs(exports.category_options, scopes).select(
        F.col("name").alias("list_name"), F.col("value").alias("code"), F.col("text").alias("label")
    )
    static_names = sorted({lst for _, lst in STATIC_QUESTIONS})
    static = exports.code_lists.where(F.col("catalog").isin(static_names)).select(
        F.col("catalog").alias("list_name"), F.col("code").cast("int").alias("code"), F.col("label")
    )
    return opts.unionByName(static)


def _answer_codes(responses: DataFrame, questions: list[tuple[str, str]]) -> DataFrame:
    """``question, list_name, codes`` per row: array answers parsed, scalar answers as one-element arrays."""
    tagged = []
    for q, lst in questions:
        codes = F.array(F.col(q)) if q in SCALAR_QUESTIONS else parse_int_array(q)
        tagged.append(F.struct(F.lit(q).alias("question"), F.lit(lst).alias("list_name"), codes.alias("codes")))
    return responses.select(F.inline(F.array(*tagged)))


def unknown_option_codes(exports: Exports, config: SurveyConfig) -> DataFrame:
    """Answer codes that are not in their question's code list, over all exports."""
    codes = _answer_codes(exports.responses, OPTION_QUESTIONS + STATIC_QUESTIONS)
    counts = (
        codes.select("question", "list_name", F.explode("codes").alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("question", "list_name", "code")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    known = answer_lists(exports, config).select("list_name", "code").distinct()
    return counts.join(known, ["list_name", "code"], "left_anti").select("question", "code", "occurrences")


def answer_frequencies(exports: Exports, config: SurveyConfig) -> DataFrame:
    """Completed interviews choosing each listed option of every multi-select question, with labels."""
    questions = [(q, lst) for q, lst in OPTION_QUESTIONS + STATIC_QUESTIONS if q not in SCALAR_QUESTIONS]
    codes = _answer_codes(exports.responses.where(completed()), questions)
    per_row = codes.select(
        "question",
        "list_name",
        "codes",
        F.explode(F.array_distinct(F.filter("codes", lambda x: x.isNotNull()))).alias("code"),
    ).select("question", "list_name", "code", F.size(F.filter("codes", lambda x: x == F.col("code"))).alias("n"))
    agg = per_row.groupBy("question", "list_name", "code").agg(
        F.count(F.lit(1)).alias("choosers"), F.sum("n").cast("bigint").alias("mentions")
    )
    labels = answer_lists(exports, config)
    return agg.join(labels, ["list_name", "code"], "inner").select("question", "code", "label", "choosers", "mentions")


def unmatched_place_names(exports: Exports, config: SurveyConfig) -> DataFrame:
    """Typed department and municipality names (after repairs) that match no catalog name."""
    rows = exports.responses.where(completed()).select(
        F.inline(
            F.array(
                F.struct(F.lit("departamento").alias("field"), repair_values("departamento", config.department_repairs).alias("value")),
                F.struct(F.lit("municipio").alias("field"), repair_values("municipio", config.municipality_repairs).alias("value")),
            )
        )
    )
    counts = rows.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(catalog_place_names(exports, config), ["field", "value"], "left_anti").select("field", "value", "rows")


def catalog_place_names(exports: Exports, config: SurveyConfig) -> DataFrame:
    """The distinct names that typed places are compared with: ``field, value``."""
    opts = exports.category_options.where(F.col("questionnaireid") == config.questionnaire)
    deps = opts.where(F.col("categoriesid") == config.categories["department"]).select(
        F.lit("departamento").alias("field"), F.col("text").alias("value")
    )
    muns = opts.where(F.col("categoriesid") == config.categories["municipality"]).select(
        F.lit("municipio").alias("field"), repair_values("text", config.municipality_repairs).alias("value")
    )
    return deps.unionByName(muns).distinct()


def place_name_suggestions(exports: Exports, config: SurveyConfig) -> DataFrame:
    """The catalog names spelt most like each typed place name that matches none.

    ``distance`` is the number of characters to insert, delete or replace, whatever the case and the
    blanks around a name.  Equally near names all appear.  Each distinct name is compared once with the
    names of its field, which are a few hundred.
    """
    spelt = lambda c: F.upper(F.trim(c))
    names = catalog_place_names(exports, config).groupBy("field").agg(F.collect_list("value").alias("names"))
    typed = unmatched_place_names(exports, config).where(F.col("value").isNotNull()).join(names, "field")
    near = F.transform("names", lambda n: F.struct(n.alias("suggestion"), F.levenshtein(spelt(F.col("value")), spelt(n)).alias("distance")))
    nearest = F.filter("near", lambda n: n["distance"] == F.array_min(F.col("near.distance")))
    return typed.withColumn("near", near).select("field", "value", F.inline(nearest), "rows").select(
        "field", "value", "suggestion", "distance", "rows")


def option_store_drift(options: DataFrame, current: str, other: str) -> DataFrame:
    """Codes that differ between two versions of a questionnaire: ``added``, ``dropped`` or ``relabelled``.

    Both versions' lists are compared in all categories, by category and value; texts exactly.
    Run it before a load uses a new version: loads never change stored catalog rows.
    """
    version = lambda q, text: options.where(F.col("questionnaireid") == q).select(
        "categoriesid", F.col("value").cast("long").alias("value"), F.col("text").alias(text), F.lit(True).alias(f"has_{text}")).distinct()
    both = version(other, "old_text").join(version(current, "new_text"), ["categoriesid", "value"], "full_outer")
    change = (F.when(F.col("has_old_text").isNull(), "added").when(F.col("has_new_text").isNull(), "dropped")
              .when(~F.col("old_text").eqNullSafe(F.col("new_text")), "relabelled"))
    return both.select("categoriesid", "value", change.alias("change"), "old_text", "new_text").where(F.col("change").isNotNull())


def ambiguous_municipality_names(exports: Exports, config: SurveyConfig) -> DataFrame:
    """Municipality names listed under two or more departments, with the completed interviews typing them."""
    muns = exports.category_options.where(
        (F.col("questionnaireid") == config.questionnaire) & (F.col("categoriesid") == config.categories["municipality"])
    ).select(repair_values("text", config.municipality_repairs).alias("name"), "parentvalue")
    shared = (
        muns.groupBy("name")
        .agg(F.array_sort(F.collect_set("parentvalue")).alias("departments"))
        .where(F.size("departments") >= 2)
    )
    typed = (
        exports.responses.where(completed())
        .groupBy(repair_values("municipio", config.municipality_repairs).alias("name"))
        .agg(F.count(F.lit(1)).alias("interviews"))
    )
    return shared.join(typed, "name", "left").select(
        "name", "departments", F.coalesce(F.col("interviews"), F.lit(0)).cast("bigint").alias("interviews")
    )


def _tagged_plot_rows(exports: Exports) -> DataFrame:
    return union_all(
        [
            exports.plot_rosters[g].select("interview__id", F.lit(g).alias("crop"), F.lit(plots).alias("tbl"))
            for g, (_, plots, _) in CROP_ROSTERS.items()
        ]
    )


def roster_plot_count_mismatch(exports: Exports) -> DataFrame:
    """Interviews whose declared plot count for an expected crop differs from the plot rows exported."""
    r = exports.responses.where(completed()).select(
        "interview__id", "expec", *[f"num_expl_agric{s}" for s in CROP_SUFFIX.values()]
    )
    counts = F.array(*[F.col(f"num_expl_agric{CROP_SUFFIX[g]}") for g in sorted(CROP_SUFFIX)])
    declared = (
        r.select("interview__id", counts.alias("counts"), F.explode(parse_int_array("expec")).alias("crop"))
        .where(F.col("crop").isin(list(CROP_SUFFIX)))
        .select("interview__id", "crop", F.try_element_at("counts", F.col("crop")).alias("declared"))
        .distinct()
    )
    plots = _tagged_plot_rows(exports).groupBy("interview__id", "crop").agg(F.count(F.lit(1)).alias("plot_rows"))
    joined = declared.join(plots, ["interview__id", "crop"], "left").select(
        "interview__id", "crop", "declared", F.coalesce(F.col("plot_rows"), F.lit(0)).cast("bigint").alias("plot_rows")
    )
    return joined.where(F.col("declared").isNull() | (F.col("declared") != F.col("plot_rows")))


def seed_vector_anomalies(exports: Exports) -> DataFrame:
    """Seed roster rows with a short path, an impossible season or an unknown seed code, per crop."""
    known_static = exports.code_lists.where(F.col("catalog") == "seed").select(F.col("code").cast("int").alias("seed")).distinct()
    tabled = sorted({c for code, raws in CANONICAL_SEEDS.items() for c in (code, *raws)})
    rows = union_all(
        [
            exports.seed_rosters[g].select(F.lit(g).alias("crop"), parse_int_array("roster__vector").alias("vec"))
            for g in CROP_ROSTERS
        ]
    ).select(
        "crop",
        F.size("vec").alias("n"),
        array_element("vec", 2).alias("season"),
        array_element("vec", 3).alias("seed"),
    )
    in_ranges = F.lit(False)
    for lo, hi, _ in SEASON_BY_SEED_RANGE:
        in_ranges = in_ranges | F.col("seed").between(lo, hi)
    flagged = rows.join(known_static.withColumn("in_catalog", F.lit(True)), "seed", "left")
    known = in_ranges | F.col("seed").isin(tabled) | F.coalesce(F.col("in_catalog"), F.lit(False))
    kinds = F.array(
        F.when(F.col("n") < 3, F.lit("short_vector")),
        F.when(F.col("season").isNull() | ~F.col("season").between(1, 7), F.lit("bad_season")),
        F.when(F.col("seed").isNotNull() & ~known, F.lit("unknown_seed")),
    )
    return (
        flagged.select("crop", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("kind"))
        .groupBy("crop", "kind")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def orphan_roster_rows(exports: Exports) -> DataFrame:
    """Roster rows no sowing-plan row can use: no completed interview, or the crop is not expected."""
    rosters = []
    for g, (_, plots, seeds) in CROP_ROSTERS.items():
        rosters.append(exports.plot_rosters[g].select("interview__id", F.lit(g).alias("crop"), F.lit(plots).alias("tbl")))
        rosters.append(exports.seed_rosters[g].select("interview__id", F.lit(g).alias("crop"), F.lit(seeds).alias("tbl")))
    counted = union_all(rosters).groupBy("tbl", "crop", "interview__id").agg(F.count(F.lit(1)).alias("n"))
    done = exports.responses.where(completed()).select("interview__id").distinct().withColumn("has_completed", F.lit(True))
    expected = (
        exports.responses.select("interview__id", F.explode(parse_int_array("expec")).alias("crop"))
        .where(F.col("crop").isNotNull())
        .distinct()
        .withColumn("is_expected", F.lit(True))
    )
    joined = counted.join(done, "interview__id", "left").join(expected, ["interview__id", "crop"], "left")
    reason = F.when(F.col("has_completed").isNull(), F.lit("no_completed_interview")).when(
        F.col("is_expected").isNull(), F.lit("crop_not_expected")
    )
    return (
        joined.select("tbl", reason.alias("reason"), "n")
        .where(F.col("reason").isNotNull())
        .groupBy("tbl", "reason")
        .agg(F.sum("n").cast("bigint").alias("rows"))
    )


def register_coverage(exports: Exports) -> DataFrame:
    """Reconcile exported interview ids with the platform register."""
    exported = exports.responses.groupBy("interview__id").agg(F.max(completed().cast("int")).alias("done"))
    register = exports.interview_register.select(F.col("interviewid").alias("interview__id")).distinct().withColumn("registered", F.lit(1))
    both = exported.join(register, "interview__id", "full_outer")
    exp_ = F.col("done").isNotNull()
    reg = F.col("registered").isNotNull()
    done = F.coalesce(F.col("done"), F.lit(0)) == 1
    counts = both.agg(
        F.count_if(done & ~reg).alias("completed_not_registered"),
        F.count_if(reg & ~exp_).alias("registered_not_exported"),
        F.count_if(exp_ & ~done).alias("exported_never_completed"),
        F.count_if(done & reg).alias("completed_and_registered"),
    )
    names = ["completed_not_registered", "registered_not_exported", "exported_never_completed", "completed_and_registered"]
    return counts.select(F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("ids")) for n in names])))


def duplicate_interview_exports(responses: DataFrame) -> DataFrame:
    """Interviews exported more than once: copies, distinct contents and completed copies."""
    repeated = responses.groupBy(F.col("interview__id").alias("id")).agg(
        F.count(F.lit(1)).alias("copies"), F.count_if(completed()).alias("completed_copies")).where(F.col("copies") >= 2)
    # Whole rows are compared only where an id repeats.
    whole_row = F.struct(*[F.col(f"`{c}`") for c in responses.columns])
    copies = responses.join(repeated, F.col("interview__id").eqNullSafe(F.col("id")))
    return copies.groupBy("interview__id", "copies", "completed_copies").agg(F.count_distinct(whole_row).alias("variants")).select(
        "interview__id", "copies", "variants", "completed_copies")


def header_key_copies(exports: Exports) -> DataFrame:
    """Completed, registered export rows per interview id, before one row per interview is chosen."""
    from surco.operators.lookups import join_register

    rows = join_register(exports.responses.where(completed()), exports.interview_register)
    return rows.select(F.col("interview__id").alias("IdPortada"))


# Reference SQL (DuckDB) for duplicate_interview_exports: copies, distinct whole rows, completed copies.
DUPLICATE_EXPORT_ROWS = """
WITH copies AS (
    SELECT interview__id, COUNT(*) AS copies,
           COUNT(*) FILTER (WHERE coalesce(resultado = 1, false) OR coalesce(resultadost = 1, false)) AS completed_copies
    FROM responses GROUP BY interview__id HAVING COUNT(*) >= 2
), variants AS (
    SELECT interview__id, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM responses) GROUP BY interview__id
)
SELECT c.interview__id, c.copies, v.variants, c.completed_copies
FROM copies c JOIN variants v ON c.interview__id IS NOT DISTINCT FROM v.interview__id
"""

# Reference SQL (DuckDB) for register_coverage: distinct ids in the export against the register.
REGISTER_COVERAGE_ROWS = """
WITH r AS (
    SELECT interview__id AS id, bool_or(coalesce(resultado = 1, false) OR coalesce(resultadost = 1, false)) AS done
    FROM responses GROUP BY interview__id
), g AS (SELECT DISTINCT interviewid AS id FROM interview_register)
SELECT 'completed_not_registered' AS measure, COUNT(*) AS ids FROM r WHERE done AND id NOT IN (SELECT id FROM g)
UNION ALL SELECT 'registered_not_exported', COUNT(*) FROM g WHERE id NOT IN (SELECT id FROM r)
UNION ALL SELECT 'exported_never_completed', COUNT(*) FROM r WHERE NOT done
UNION ALL SELECT 'completed_and_registered', COUNT(*) FROM r WHERE done AND id IN (SELECT id FROM g)
"""

# Reference SQL (DuckDB) for option_store_drift between the two versions that the survey knows.
OPTION_DRIFT_ROWS = f"""
WITH new AS (SELECT categoriesid, value, text FROM option_store WHERE questionnaireid = '{CURRENT_QUESTIONNAIRE}'),
old AS (SELECT categoriesid, value, text FROM option_store WHERE questionnaireid = '{PREVIOUS_QUESTIONNAIRE}')
SELECT categoriesid, value, 'added' AS change, NULL AS old_text, text AS new_text FROM new ANTI JOIN old USING (categoriesid, value)
UNION ALL SELECT categoriesid, value, 'dropped', text, NULL FROM old ANTI JOIN new USING (categoriesid, value)
UNION ALL SELECT categoriesid, value, 'relabelled', old.text, new.text FROM old JOIN new USING (categoriesid, value) WHERE old.text <> new.text
"""
