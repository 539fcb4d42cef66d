"""The seventeen table jobs of the survey warehouse.

Each job turns the raw exports (and the catalogs already stored) into the
batch of one warehouse table: the contract's columns, with decimals still
unrounded so that :func:`surco.operators.integrity.conform` can both round
them and report values that do not fit.  Loading rules (insert-only key,
parent check, quarantine) are applied by :mod:`surco.plans.warehouse`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surco.functions import (
    array_element,
    choose_columns,
    classify_labels,
    completed,
    decode_labels,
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
    wide_decimal,
)
from surco.operators.frames import dedupe_by_key, union_all
from surco.operators.lookups import join_register, join_rosters, lookup_by_name
from surco.operators.reshape import emit_rows, explode_multiselect, stack_multiselects, unpivot_selected
from surco.plans import tables as T
from surco.plans.survey import (
    CANONICAL_SEEDS,
    CAUSE_OTHER,
    CROP_PREVIOUS,
    CROP_SUFFIX,
    NOT_DEFINED,
    PACKAGE_SEASON,
    RESOURCE_KINDS,
    SEASON_BY_SEED_RANGE,
    SEED_PACKAGES,
    STATIC_CATALOGS,
    TYPOLOGY_LABELS,
    SurveyConfig,
)
from surco.sources.catalogs import option_catalog, option_catalogs, static_catalog
from surco.sources.exports import Exports
from surco.sources.schemas import CROP_ROSTERS
from surco.operators.integrity import TableContract

GPS_MEMBERS = ["Altitude", "Latitude", "Longitude", "Accuracy"]


@dataclass
class JobContext:
    """What a job may read: the run's exports, the store's current tables and the survey parameters."""

    exports: Exports
    store: object
    config: SurveyConfig
    #: Which completed exports a job gets, as a function of them; all, unless given.
    choose: Callable[[DataFrame], DataFrame] | None = None
    #: The completed exports, where they were already brought together for several jobs.
    completed: DataFrame | None = None

    def options(self, category: str) -> DataFrame:
        return option_catalog(self.exports.category_options, self.config.categories[category], self.config.questionnaire)

    def stored(self, contract: TableContract) -> DataFrame:
        return self.store.read(contract.table, contract.schema)

    def completed_responses(self) -> DataFrame:
        if self.completed is not None:
            return self.completed
        rows = self.exports.responses.where(completed())
        return self.choose(rows) if self.choose else rows


@dataclass(frozen=True)
class TableJob:
    """A named job writing one warehouse table.

    ``per_interview`` says that a row of interview x needs a completed export of x, so that interviews can
    be left out before their answers are spread over rows.  ``answers`` names the columns of completed exports
    that such a job reads besides the id; jobs that name them can share one choice of interviews.
    """

    name: str
    contract: TableContract
    build: Callable[[JobContext], DataFrame]
    per_interview: bool = False
    answers: tuple[str, ...] = ()


# -- catalogs -----------------------------------------------------------------


def _strict_int(c: F.Column, what: str) -> F.Column:
    """Integer from numeric text; anything else fails the job whatever the ANSI setting."""
    return F.when(
        c.isNotNull() & c.try_cast("int").isNull(),
        F.raise_error(F.concat(F.lit(f"{what}: not an integer code: "), c)),
    ).otherwise(c.try_cast("int"))


def build_dim_department(ctx: JobContext) -> DataFrame:
    return ctx.options("department").select(F.col("value").alias("IdDepto"), F.col("text").alias("Departamento"))


def build_dim_municipality(ctx: JobContext) -> DataFrame:
    return ctx.options("municipality").select(
        F.col("value").alias("IdMunicipio"),
        repair_values("text", ctx.config.municipality_repairs).alias("Municipio"),
        F.col("parentvalue").alias("IdDepto"),
    )


def build_dim_country(ctx: JobContext) -> DataFrame:
    return ctx.options("country").select(F.col("value").alias("IdPais"), F.col("text").alias("Pais"))


def build_dim_cause(ctx: JobContext) -> DataFrame:
    return ctx.options("cause").select(
        F.col("value").alias("IdCausa"),
        F.col("text").alias("Causa"),
        classify_labels("text", ctx.config.cause_groups, CAUSE_OTHER).alias("TipoCausa"),
    )


def _static(job: str, contract: TableContract, with_kind: bool = False) -> Callable[[JobContext], DataFrame]:
    key, label = contract.names[0], contract.names[1]

    def build(ctx: JobContext) -> DataFrame:
        rows = static_catalog(ctx.exports.code_lists, STATIC_CATALOGS[job])
        cols = [_strict_int(F.col("code"), job).alias(key), F.col("label").alias(label)]
        if with_kind:
            cols.append(F.col("kind").alias(contract.names[2]))
        return rows.select(*cols)

    return build


# -- producers and interview headers --------------------------------------------


def _located_responses(ctx: JobContext, df: DataFrame) -> DataFrame:
    """Add department and municipality ids looked up by repaired name (``IdDepto``, ``IdMunicipio``, ``mun_depto``).

    The municipality is matched by name in any department, so a name shared by
    two departments yields two rows; the caller's de-duplication prefers the
    one inside the matched department.
    """
    deps = ctx.stored(T.DEPARTAMENTO)
    muns = ctx.stored(T.MUNICIPIO)
    out = lookup_by_name(
        df, repair_values("departamento", ctx.config.department_repairs), deps, "Departamento", {"IdDepto": "IdDepto"}
    )
    return lookup_by_name(
        out,
        repair_values("municipio", ctx.config.municipality_repairs),
        muns,
        "Municipio",
        {"IdMunicipio": "IdMunicipio", "IdDepto": "mun_depto"},
    )


def place_order(extra: list | None = None) -> list:
    """Preference among exports of one key: latest date, smallest id, municipality inside the department."""
    order = [
        (F.col("fecha_entr"), "desc_time"),
        (F.col("interview__id"), "asc"),
        (F.when(F.col("mun_depto") == F.col("IdDepto"), F.lit(0)).otherwise(F.lit(1)), "asc"),
        (F.col("IdMunicipio"), "asc"),
    ]
    return order + (extra or [])


def _gps(prefix: str = "gps") -> dict[str, F.Column]:
    return {m: wide_decimal(F.col(f"{prefix}.{m}")) for m in GPS_MEMBERS}


def build_producers(ctx: JobContext) -> DataFrame:
    r = ctx.completed_responses().select(
        "interview__id",
        "fecha_entr",
        "folio",
        "tipo_prod",
        "departamento",
        "municipio",
        json_fields("geo_est", GPS_MEMBERS).alias("gps"),
    )
    located = _located_responses(ctx, r)
    gps = _gps()
    rows = located.select(
        F.col("folio").alias("IdFolio"),
        "IdDepto",
        "IdMunicipio",
        F.year("fecha_entr").alias("Anio"),
        decode_labels("tipo_prod", {str(k): v for k, v in TYPOLOGY_LABELS.items()}, NOT_DEFINED).alias("TipologiaProd"),
        gps["Altitude"].alias("Altitud"),
        gps["Latitude"].alias("Latitud"),
        gps["Longitude"].alias("Longitud"),
        "fecha_entr",
        "interview__id",
        "mun_depto",
    )
    kept = dedupe_by_key(rows, ["IdFolio"], place_order())
    return kept.select(*T.PRODUCTORES.names)


def header_rows(ctx: JobContext) -> DataFrame:
    """Completed, registered exports with the header's columns, before one row per interview is chosen."""
    r = join_register(ctx.completed_responses(), ctx.exports.interview_register)
    r = r.select(
        "interview__id",
        "fecha_entr",
        "folio",
        "resultado",
        "paquete",
        "otros_robros",
        "tipo_pro",
        "tipo_prost",
        "dirigida",
        "dirigidast",
        "departamento",
        "municipio",
        json_fields("geo_est", GPS_MEMBERS).alias("gps"),
    )
    located = _located_responses(ctx, r)
    gps = _gps()
    return located.select(
        F.col("interview__id").alias("IdPortada"),
        F.year("fecha_entr").alias("Anio"),
        F.col("folio").alias("IdFolio"),
        F.col("fecha_entr").alias("FechaEntrevista"),
        gps["Altitude"].alias("Altitud"),
        gps["Latitude"].alias("Latitud"),
        gps["Longitude"].alias("Longitud"),
        gps["Accuracy"].alias("Precision"),
        recode_yes_no("paquete").alias("Recibepqtmag"),
        F.col("IdDepto").alias("IdDeptoexplt"),
        F.col("IdMunicipio").alias("IdMunicipioexp"),
        F.col("resultado").alias("ResultadoEntrevista"),
        F.coalesce(format_list(parse_int_array("otros_robros")), F.lit(NOT_DEFINED)).alias("OtrosRubros"),
        decode_labels(reconcile_answers("tipo_pro", "tipo_prost"), TYPOLOGY_LABELS, NOT_DEFINED).alias("TipologiaProductor"),
        reconcile_answers("dirigida", "dirigidast").cast("string").alias("EncRealizadaA"),
        "fecha_entr",
        "interview__id",
        "mun_depto",
        "IdDepto",
        "IdMunicipio",
    )


def build_interviews(ctx: JobContext) -> DataFrame:
    rows = header_rows(ctx)
    kept = dedupe_by_key(rows, ["IdPortada"], place_order([(F.col("ResultadoEntrevista"), "asc")]))
    return kept.select(*T.PORTADA.names)


# -- child tables -----------------------------------------------------------------


def build_interview_causes(ctx: JobContext) -> DataFrame:
    r = ctx.completed_responses().select("interview__id", "resul")
    return explode_multiselect(r, "resul", "IdCausa").select(F.col("interview__id").alias("IdPortada"), "IdCausa")


def build_previous_cycle(ctx: JobContext) -> DataFrame:
    groups = {
        g: {"area": f"area{name}", "production": f"produccion{name}"} for g, name in CROP_PREVIOUS.items()
    }
    r = ctx.completed_responses()
    rows = unpivot_selected(r, "tipo_cul", groups, keep=["interview__id", "fecha_entr", "compareapc"], out="IdGrano")
    return rows.select(
        F.col("interview__id").alias("IdPortada"),
        F.col("fecha_entr").alias("Fecha"),
        "IdGrano",
        wide_decimal(F.coalesce(F.col("area"), F.lit(0.0))).alias("AreaCicloAnt"),
        wide_decimal(F.coalesce(F.col("production"), F.lit(0.0))).alias("ProduccionCicloAnt"),
        F.col("compareapc").cast("string").alias("Resultado"),
    )


def build_farm_funding(ctx: JobContext) -> DataFrame:
    r = ctx.completed_responses().select(
        "interview__id", "credito", "lcredito", "inversionagricolaactual", "remesa", "porc_rem", "pais"
    )
    rows = explode_multiselect(r, "lcredito", "IdOrigenCredito")
    return rows.select(
        F.col("interview__id").alias("IdPortada"),
        recode_yes_no("credito").alias("SolicitoCredito"),
        "IdOrigenCredito",
        wide_decimal("inversionagricolaactual").alias("InversionCredito"),
        recode_yes_no("remesa").alias("RecibeRemesa"),
        F.col("porc_rem").alias("IdIntervalo"),
        F.col("pais").alias("IdPais"),
    )


def build_interview_resources(ctx: JobContext) -> DataFrame:
    r = ctx.completed_responses().select("interview__id", *[col for _, col, _ in RESOURCE_KINDS])
    chosen = stack_multiselects(r, {tag: col for tag, col, _ in RESOURCE_KINDS}, keep=["interview__id"], tag="Tipo", out="code")
    scopes = [(tag, ctx.config.questionnaire, ctx.config.categories[cat]) for tag, _, cat in RESOURCE_KINDS]
    opts = option_catalogs(ctx.exports.category_options, scopes).select(
        F.col("name").alias("opt_tipo"), F.col("value").alias("opt_value"), F.col("text").alias("opt_text")
    )
    labelled = chosen.join(
        opts, (F.col("Tipo") == F.col("opt_tipo")) & (F.col("code") == F.col("opt_value")), "inner"
    ).select("interview__id", "Tipo", replace_first_newline("opt_text").alias("label"))
    resources = ctx.stored(T.INSPRACTMAQ).select(
        F.col("InsPracMaq").alias("res_label"), F.col("Tipo").alias("res_tipo"), "IdInsPracMaq"
    )
    resolved = labelled.join(
        resources, (F.col("label") == F.col("res_label")) & (F.col("Tipo") == F.col("res_tipo")), "left"
    )
    return resolved.select(F.col("interview__id").alias("IdPortada"), "IdInsPracMaq")


def _tagged_rosters(ctx: JobContext) -> tuple[DataFrame, DataFrame]:
    """All four crops' seed rows and plot rows, each tagged with its crop, as one frame apiece."""
    seeds, plots = [], []
    for g, (suffix, _, _) in CROP_ROSTERS.items():
        s = ctx.exports.seed_rosters[g]
        vec = parse_int_array("roster__vector")
        seeds.append(
            s.select(
                "interview__id",
                F.lit(g).alias("crop"),
                array_element(vec, 1).alias("plot"),
                array_element(vec, 2).alias("raw_season"),
                array_element(vec, 3).alias("raw_seed"),
                F.col(f"area{suffix}").alias("area"),
                F.col(f"produccion{suffix}").alias("production"),
            )
        )
        p = ctx.exports.plot_rosters[g]
        plots.append(
            p.select(
                "interview__id",
                F.lit(g).alias("crop"),
                array_element(parse_int_array("roster__vector"), 1).alias("plot"),
                F.col(f"depto_explos{suffix}").alias("depto"),
                F.col(f"munic_explos{suffix}").alias("munic"),
            )
        )
    return union_all(seeds), union_all(plots)


def _expected_crops(ctx: JobContext) -> DataFrame:
    """Each completed export with each occurrence of a crop 1-4 in the expected crops of any export of its interview.

    An interview exported twice counts its crops twice for each of its completed exports.
    """
    counts = F.array(*[F.col(f"num_expl_agric{CROP_SUFFIX[g]}") for g in sorted(CROP_SUFFIX)])
    completed_rows = ctx.completed_responses().select("interview__id", counts.alias("counts"))
    occ = ctx.exports.responses.select("interview__id", F.explode(parse_int_array("expec")).alias("crop"))
    occ = occ.where(F.col("crop").isin(list(CROP_SUFFIX))).join(completed_rows, "interview__id")
    return occ.select("interview__id", "crop", F.try_element_at("counts", F.col("crop")).alias("numexp"))


def _package_rows(ctx: JobContext) -> DataFrame:
    """Sowing rows for government seed packages, located by name or by the coded other place."""
    r = ctx.completed_responses().select(
        "interview__id", "departamento", "municipio", "lugar_sede", "depto_sede", "mun_sede",
        *[col for _, _, col in SEED_PACKAGES],
    )
    emitted = emit_rows(
        r,
        [
            (
                F.col(col) > 0,
                {
                    "crop": F.lit(g),
                    "raw_seed": F.lit(seed),
                    "area": F.col(col),
                },
            )
            for g, seed, col in SEED_PACKAGES
        ],
        keep=["interview__id", "departamento", "municipio", "lugar_sede", "depto_sede", "mun_sede"],
    )
    deps = ctx.options("department")
    muns = ctx.options("municipality")
    named = emitted.join(
        deps.select(F.col("text").alias("dep_text"), F.col("value").alias("dep_by_name")),
        replace_all("departamento", "�", "Ñ") == F.col("dep_text"),
        "left",
    )
    named = named.join(
        muns.select(F.col("text").alias("mun_text"), F.col("parentvalue").alias("mun_parent"), F.col("value").alias("mun_by_name")),
        (F.col("municipio") == F.col("mun_text")) & (F.col("dep_by_name") == F.col("mun_parent")),
        "left",
    )
    coded = named.join(
        deps.select(F.col("value").alias("dep_by_code")).distinct(), F.col("depto_sede") == F.col("dep_by_code"), "left"
    ).join(muns.select(F.col("value").alias("mun_by_code")).distinct(), F.col("mun_sede") == F.col("mun_by_code"), "left")
    return coded.select(
        "interview__id",
        "crop",
        F.lit(1).alias("numexp"),
        choose_columns("lugar_sede", "dep_by_name", "dep_by_code").alias("depto"),
        choose_columns("lugar_sede", "mun_by_name", "mun_by_code").alias("munic"),
        F.lit(PACKAGE_SEASON).alias("raw_season"),
        "raw_seed",
        "area",
        F.lit(0.0).alias("production"),
    )


def sowing_rows(ctx: JobContext, by_plot: bool) -> DataFrame:
    """Sowing plan rows before cleaning: roster rows and package rows, raw season and seed."""
    seeds, plots = _tagged_rosters(ctx)
    paired = join_rosters(seeds, plots, _expected_crops(ctx), ["interview__id", "crop"], path="plot", path_depth=1 if by_plot else 0)
    roster_rows = paired.select(
        "interview__id", "crop", "numexp", "depto", "munic", "raw_season", "raw_seed", "area", "production"
    )
    return roster_rows.unionByName(_package_rows(ctx))


def _build_sowing(by_plot: bool | None) -> Callable[[JobContext], DataFrame]:
    def build(ctx: JobContext) -> DataFrame:
        plot_mode = (ctx.config.roster_mode == "plot") if by_plot is None else by_plot
        rows = sowing_rows(ctx, plot_mode).where(F.col("raw_seed").isNotNull())
        return rows.select(
            F.col("interview__id").alias("IdPortada"),
            F.col("crop").alias("IdGrano"),
            "numexp",
            F.col("depto").alias("IdDeptoexp"),
            F.col("munic").alias("IdMuniexp"),
            override_by_range("raw_season", "raw_seed", SEASON_BY_SEED_RANGE).alias("IdEpoca"),
            remap_codes("raw_seed", CANONICAL_SEEDS).alias("IdSemilla"),
            wide_decimal("area").alias("Area"),
            wide_decimal("production").alias("Produccion"),
        )

    return build


build_sowing_plan = _build_sowing(None)
build_sowing_plan_by_plot = _build_sowing(True)

CATALOG_JOBS = [
    TableJob("dim_department", T.DEPARTAMENTO, build_dim_department),
    TableJob("dim_municipality", T.MUNICIPIO, build_dim_municipality),
    TableJob("dim_country", T.PAIS_REMESAS, build_dim_country),
    TableJob("dim_cause", T.CAUSAS, build_dim_cause),
    TableJob("dim_resource", T.INSPRACTMAQ, _static("dim_resource", T.INSPRACTMAQ, with_kind=True)),
    TableJob("dim_remittance_band", T.INTERVALOS, _static("dim_remittance_band", T.INTERVALOS)),
    TableJob("dim_credit_source", T.ORIGEN_CREDITO, _static("dim_credit_source", T.ORIGEN_CREDITO)),
    TableJob("dim_season", T.EPOCAS, _static("dim_season", T.EPOCAS)),
    TableJob("dim_seed", T.SEMILLA, _static("dim_seed", T.SEMILLA)),
    TableJob("dim_crop", T.GRANOS, _static("dim_crop", T.GRANOS)),
]
PRODUCER_JOB = TableJob("producers", T.PRODUCTORES, build_producers)
HEADER_JOB = TableJob("interviews", T.PORTADA, build_interviews)
SOWING_ANSWERS = (
    *[f"num_expl_agric{c}" for c in CROP_SUFFIX.values()],
    "departamento", "municipio", "lugar_sede", "depto_sede", "mun_sede",
    *[col for _, _, col in SEED_PACKAGES],
)
CHILD_JOBS = [
    TableJob("interview_causes", T.CAUSA_SIEMBRA, build_interview_causes, per_interview=True, answers=("resul",)),
    TableJob(
        "previous_cycle", T.COMPARA, build_previous_cycle, per_interview=True,
        answers=("tipo_cul", "fecha_entr", "compareapc", *[f"{m}{name}" for name in CROP_PREVIOUS.values() for m in ("area", "produccion")]),
    ),
    TableJob(
        "farm_funding", T.FONDOS, build_farm_funding, per_interview=True,
        answers=("credito", "lcredito", "inversionagricolaactual", "remesa", "porc_rem", "pais"),
    ),
    TableJob("sowing_plan", T.SIEMBRA, build_sowing_plan, per_interview=True, answers=SOWING_ANSWERS),
    TableJob(
        "interview_resources", T.INSPRACTMAQ_SIEMBRA, build_interview_resources, per_interview=True,
        answers=tuple(col for _, col, _ in RESOURCE_KINDS),
    ),
]
SOWING_BY_PLOT_JOB = TableJob("sowing_plan_by_plot", T.SIEMBRA, build_sowing_plan_by_plot, per_interview=True, answers=SOWING_ANSWERS)
INTERVIEW_JOBS = [HEADER_JOB, *CHILD_JOBS]
ALL_JOBS = [*CATALOG_JOBS, PRODUCER_JOB, *INTERVIEW_JOBS]
JOBS_BY_NAME = {j.name: j for j in [*ALL_JOBS, SOWING_BY_PLOT_JOB]}
