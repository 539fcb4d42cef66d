"""Parameters of the crop-intention survey: questionnaire scope, code tables and repairs.

Operators know nothing about this survey; the table jobs take a
:class:`SurveyConfig`, whose defaults describe the current questionnaire.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Questionnaire version whose code lists are loaded.
CURRENT_QUESTIONNAIRE = "5d0c7a2e-1b4f-4e8a-9c3d-2f6b8a1e7c40"

# The version before it, whose lists are mostly alike.
PREVIOUS_QUESTIONNAIRE = "8e3f1c9a-6d2b-4a7e-b1c5-0f9d3e2a6b18"

# Category ids of the option store, by list.
CATEGORY_IDS = {
    "department": "1f2e3d4c-0a9b-4c8d-8e7f-6a5b4c3d2e10",
    "municipality": "2a3b4c5d-1e0f-4a9b-9c8d-7e6f5a4b3c21",
    "country": "3b4c5d6e-2f1a-4b0c-8d9e-8f7a6b5c4d32",
    "cause": "4c5d6e7f-3a2b-4c1d-9e0f-9a8b7c6d5e43",
    "input": "5d6e7f8a-4b3c-4d2e-8f1a-0b9c8d7e6f54",
    "machine": "6e7f8a9b-5c4d-4e3f-9a2b-1c0d9e8f7a65",
    "practice": "7f8a9b0c-6d5e-4f4a-8b3c-2d1e0f9a8b76",
    "activity": "8a9b0c1d-7e6f-4a5b-9c4d-3e2f1a0b9c87",
    "outcome": "9b0c1d2e-8f7a-4b6c-8d5e-4f3a2b1c0d98",
}

# Whole-value name repairs for text damaged by the export (U+FFFD in place of Ñ).
DEPARTMENT_REPAIRS = {"PE�ASCO": "PEÑASCO"}
MUNICIPALITY_REPAIRS = {"ALDEA LA MU�ECA": "ALDEA LA MUÑECA"}

# Cause labels of the current questionnaire by group: reasons to sow more
# (values 1-8), less (9-16) and the same (17-24); any other text is 'Otro'.
CAUSE_GROUPS = {
    "Mayor": [
        "Espera mejores precios de venta",
        "Tiene más tierra disponible",
        "Recibió crédito a tiempo",
        "Mejoró el acceso a semilla",
        "Hubo buenas lluvias el ciclo anterior",
        "Contrató más mano de obra",
        "Tiene contrato de compra asegurado",
        "Recuperó tierra alquilada",
    ],
    "Menor": [
        "Los insumos están muy caros",
        "Perdió cosecha el ciclo anterior",
        "No consiguió crédito",
        "Vendió o alquiló parte de la tierra",
        "Teme sequía",
        "Falta mano de obra",
        "Cambió a otro cultivo",
        "Problemas de salud en la familia",
    ],
    "Igual": [
        "Siembra lo mismo cada año",
        "La tierra no alcanza para más",
        "Los precios siguen iguales",
        "Tiene la misma semilla guardada",
        "No hay razones para cambiar",
        "Lo decide el dueño de la tierra",
        "Misma cantidad de ayuda familiar",
        "Sembrará a lamedida de siempre",
    ],
}
CAUSE_OTHER = "Otro"

# Producer typology labels by code; anything else is NOT_DEFINED.
TYPOLOGY_LABELS = {1: "Productor Comercial", 2: "Productor de Subsistencia"}
NOT_DEFINED = "No Definido"

# Season forced by the raw seed code's inclusive range: (low, high, season).
SEASON_BY_SEED_RANGE = [
    (101, 109, 1),
    (201, 209, 2),
    (301, 309, 3),
    (410, 411, 4),
    (510, 511, 5),
    (610, 611, 6),
]

# Canonical seed code and the raw seed codes collapsed into it; other codes pass through.
CANONICAL_SEEDS = {
    101: (108, 201, 208, 301, 308),
    102: (202, 302),
    103: (109, 203, 209, 303, 309, 411, 511, 611),
    104: (204, 304),
    105: (205, 305),
    106: (206, 306),
    109: (107, 207, 307, 410, 510, 610),
}

# Government seed packages: (crop, package seed code, answer column with the area sown).
SEED_PACKAGES = [(1, 120, "semilla_maiz"), (2, 121, "semilla_frijol")]
PACKAGE_SEASON = 7

# Crop code -> column suffix of roster and plot-count columns, and of last cycle's measures.
CROP_SUFFIX = {1: "m", 2: "f", 3: "s", 4: "a"}
CROP_PREVIOUS = {1: "maiz", 2: "frijol", 3: "sorgo", 4: "arroz"}

# Resource kinds: (tag stored in INSPRACTMAQ.Tipo, answer column, option category).
RESOURCE_KINDS = [
    ("Insumos", "insumos", "input"),
    ("Maquinaria y equipo", "equipo_y_maquinaria", "machine"),
    ("Practicas", "practicas", "practice"),
]

# Static catalogs shipped with the jobs: job -> catalog name in the code lists.
STATIC_CATALOGS = {
    "dim_resource": "resource",
    "dim_remittance_band": "remittance_band",
    "dim_credit_source": "credit_source",
    "dim_season": "season",
    "dim_seed": "seed",
    "dim_crop": "crop",
}


@dataclass(frozen=True)
class SurveyConfig:
    """Everything the table jobs need to know about one survey.

    ``roster_mode`` chooses how seed rows meet plot rows in the sowing plan:
    ``"interview"`` pairs each seed row with every plot of its interview and
    crop (the historical behaviour, which counts a seed row once per plot);
    ``"plot"`` ties each seed row to its own plot (same first path element).
    """

    questionnaire: str = CURRENT_QUESTIONNAIRE
    categories: dict = field(default_factory=lambda: dict(CATEGORY_IDS))
    department_repairs: dict = field(default_factory=lambda: dict(DEPARTMENT_REPAIRS))
    municipality_repairs: dict = field(default_factory=lambda: dict(MUNICIPALITY_REPAIRS))
    cause_groups: dict = field(default_factory=lambda: {k: list(v) for k, v in CAUSE_GROUPS.items()})
    roster_mode: str = "interview"
