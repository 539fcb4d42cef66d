"""Declared schemas of the raw survey exports.

Multi-select answers and roster path vectors arrive as array text
(``{3,1,NULL}``) and are declared as strings; they are parsed by
:func:`surco.functions.parse_int_array` where a job needs them.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from surco.sources.types import schema_of

_MULTI_SELECT = ("otros_robros", "resul", "tipo_cul", "lcredito", "expec", "insumos", "practicas", "equipo_y_maquinaria")

RESPONSES = schema_of(
    ", ".join(
        [
            "interview__id string",
            "folio int",
            "fecha_entr timestamp_ntz",
            "resultado int",
            "resultadost int",
            "departamento string",
            "municipio string",
            "geo_est string",
            "tipo_prod string",
            "tipo_pro int",
            "tipo_prost int",
            "dirigida int",
            "dirigidast int",
            "paquete int",
            "credito int",
            "remesa int",
            "otros_robros string",
            "resul string",
            "tipo_cul string",
            "areamaiz double",
            "produccionmaiz double",
            "areafrijol double",
            "produccionfrijol double",
            "areasorgo double",
            "produccionsorgo double",
            "areaarroz double",
            "produccionarroz double",
            "compareapc int",
            "lcredito string",
            "inversionagricolaactual double",
            "porc_rem int",
            "pais int",
            "expec string",
            "num_expl_agricm int",
            "num_expl_agricf int",
            "num_expl_agrics int",
            "num_expl_agrica int",
            "semilla_maiz double",
            "semilla_frijol double",
            "lugar_sede int",
            "depto_sede int",
            "mun_sede int",
            "insumos string",
            "practicas string",
            "equipo_y_maquinaria string",
        ]
    )
)

INTERVIEW_REGISTER = schema_of("interviewid string, status string, updatedate timestamp_ntz")

CATEGORY_OPTIONS = schema_of(
    "questionnaireid string, categoriesid string, value int, text string, parentvalue int"
)

CODE_LISTS = schema_of("catalog string, code string, label string, kind string")


def plot_roster(suffix: str) -> StructType:
    """Plot roster of one crop: department and municipality option values per plot."""
    return schema_of(
        f"interview__id string, roster__vector string, depto_explos{suffix} int, munic_explos{suffix} int"
    )


def seed_roster(suffix: str) -> StructType:
    """Seed roster of one crop: area and production per plot, season and seed."""
    return schema_of(
        f"interview__id string, roster__vector string, area{suffix} double, produccion{suffix} double"
    )


# Crop code -> (column suffix, plot roster table, seed roster table).
CROP_ROSTERS = {
    1: ("m", "rmaiz", "rsemillam"),
    2: ("f", "rfrijol", "rsemillaf"),
    3: ("s", "rsorgo", "rsemillas"),
    4: ("a", "rarroz", "rsemillaa"),
}

EXPORT_SCHEMAS: dict[str, StructType] = {
    "responses": RESPONSES,
    "interview_register": INTERVIEW_REGISTER,
    "category_options": CATEGORY_OPTIONS,
    "code_lists": CODE_LISTS,
}
for _crop, (_suffix, _plots, _seeds) in CROP_ROSTERS.items():
    EXPORT_SCHEMAS[_plots] = plot_roster(_suffix)
    EXPORT_SCHEMAS[_seeds] = seed_roster(_suffix)

MULTI_SELECT_COLUMNS = _MULTI_SELECT
