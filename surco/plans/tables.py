"""Contracts of the warehouse tables: stored types, NOT NULL, lengths, keys and references."""

from __future__ import annotations

from surco.operators.integrity import Col, TableContract

DEC_GPS = "decimal(9,6)"
DEC_AREA = "decimal(6,2)"
DEC_MONEY = "decimal(10,2)"

PORTADA_REF = ("Portada", "IdPortada")


def _catalog(table: str, key: str, cols: list[Col]) -> TableContract:
    return TableContract(
        table=table,
        columns=(Col(key, "int", required=True), *cols),
        load_key=key,
        primary_key=key,
        row_key=key,
        catalog=True,
    )


DEPARTAMENTO = _catalog("Departamento", "IdDepto", [Col("Departamento", "string", max_length=255)])
MUNICIPIO = _catalog(
    "Municipio",
    "IdMunicipio",
    [
        Col("Municipio", "string", required=True, max_length=255),
        Col("IdDepto", "int", required=True, references=("Departamento", "IdDepto")),
    ],
)
PAIS_REMESAS = _catalog("PaisRemesas", "IdPais", [Col("Pais", "string", max_length=100)])
CAUSAS = _catalog(
    "Causas",
    "IdCausa",
    [Col("Causa", "string", required=True, max_length=250), Col("TipoCausa", "string", required=True, max_length=100)],
)
INSPRACTMAQ = _catalog(
    "INSPRACTMAQ",
    "IdInsPracMaq",
    [Col("InsPracMaq", "string", required=True, max_length=500), Col("Tipo", "string", max_length=50)],
)
INTERVALOS = _catalog("IntervalosRemesas", "IdIntervalo", [Col("Intervalo", "string", required=True, max_length=50)])
ORIGEN_CREDITO = _catalog("OrigenCredito", "IdOrigenCredito", [Col("NombOrigen", "string", required=True, max_length=100)])
EPOCAS = _catalog("Epocas", "IdEpoca", [Col("Epoca", "string", max_length=50)])
SEMILLA = _catalog("Semilla", "Idsemilla", [Col("Semilla", "string", max_length=50)])
GRANOS = _catalog("GranosBasicos", "IdGrano", [Col("Grano", "string", max_length=50)])

PRODUCTORES = TableContract(
    table="Productores",
    columns=(
        Col("IdFolio", "int", required=True),
        Col("IdDepto", "int", required=True, references=("Departamento", "IdDepto")),
        Col("IdMunicipio", "int", required=True, references=("Municipio", "IdMunicipio")),
        Col("Anio", "int", required=True),
        Col("TipologiaProd", "string", required=True, max_length=50),
        Col("Altitud", DEC_GPS),
        Col("Latitud", DEC_GPS),
        Col("Longitud", DEC_GPS),
    ),
    load_key="IdFolio",
    row_key="IdFolio",
)

PORTADA = TableContract(
    table="Portada",
    columns=(
        Col("IdPortada", "string", required=True, max_length=50),
        Col("Anio", "int", required=True),
        Col("IdFolio", "int", required=True),
        Col("FechaEntrevista", "timestamp_ntz"),
        Col("Altitud", DEC_GPS),
        Col("Latitud", DEC_GPS),
        Col("Longitud", DEC_GPS),
        Col("Precision", DEC_GPS),
        Col("Recibepqtmag", "boolean"),
        Col("IdDeptoexplt", "int", required=True, references=("Departamento", "IdDepto")),
        Col("IdMunicipioexp", "int", required=True, references=("Municipio", "IdMunicipio")),
        Col("ResultadoEntrevista", "int", required=True),
        Col("OtrosRubros", "string", max_length=500),
        Col("TipologiaProductor", "string", max_length=50),
        Col("EncRealizadaA", "string", max_length=100),
    ),
    load_key="IdPortada",
    primary_key="IdPortada",
    row_key="IdPortada",
)


def _child(table: str, cols: list[Col]) -> TableContract:
    return TableContract(
        table=table,
        columns=(Col("IdPortada", "string", required=True, max_length=50, references=PORTADA_REF), *cols),
        load_key="IdPortada",
        parent=PORTADA_REF,
        row_key="IdPortada",
    )


SIEMBRA = _child(
    "SiembraExpectativa",
    [
        Col("IdGrano", "int", required=True, references=("GranosBasicos", "IdGrano")),
        Col("numexp", "int", required=True),
        Col("IdDeptoexp", "int", required=True, references=("Departamento", "IdDepto")),
        Col("IdMuniexp", "int", required=True, references=("Municipio", "IdMunicipio")),
        Col("IdEpoca", "int", required=True, references=("Epocas", "IdEpoca")),
        Col("IdSemilla", "int", required=True, references=("Semilla", "Idsemilla")),
        Col("Area", DEC_AREA, required=True),
        Col("Produccion", DEC_AREA),
    ],
)
COMPARA = _child(
    "Compara",
    [
        Col("Fecha", "timestamp_ntz"),
        Col("IdGrano", "int", required=True, references=("GranosBasicos", "IdGrano")),
        Col("AreaCicloAnt", DEC_AREA, required=True),
        Col("ProduccionCicloAnt", DEC_AREA),
        Col("Resultado", "string", max_length=100),
    ],
)
CAUSA_SIEMBRA = _child("CausaSiembra", [Col("IdCausa", "int", required=True, references=("Causas", "IdCausa"))])
FONDOS = _child(
    "FondosAgricolas",
    [
        Col("SolicitoCredito", "boolean"),
        Col("IdOrigenCredito", "int", references=("OrigenCredito", "IdOrigenCredito")),
        Col("InversionCredito", DEC_MONEY),
        Col("RecibeRemesa", "boolean"),
        Col("IdIntervalo", "int", references=("IntervalosRemesas", "IdIntervalo")),
        Col("IdPais", "int", references=("PaisRemesas", "IdPais")),
    ],
)
INSPRACTMAQ_SIEMBRA = _child(
    "INSPRACTMAQSiembra", [Col("IdInsPracMaq", "int", required=True, references=("INSPRACTMAQ", "IdInsPracMaq"))]
)

ENCUESTAS_CONTESTADAS = TableContract(
    table="EncuestasContestadas",
    columns=(Col("IdPortada", "string", required=True, max_length=50, references=PORTADA_REF), Col("creado_el", "timestamp_ntz", required=True)),
    load_key="IdPortada",
    row_key="IdPortada",
)

CATALOG_CONTRACTS = {
    c.table: c
    for c in (DEPARTAMENTO, MUNICIPIO, PAIS_REMESAS, CAUSAS, INSPRACTMAQ, INTERVALOS, ORIGEN_CREDITO, EPOCAS, SEMILLA, GRANOS)
}
ALL_CONTRACTS = {
    **CATALOG_CONTRACTS,
    **{
        c.table: c
        for c in (PRODUCTORES, PORTADA, SIEMBRA, COMPARA, CAUSA_SIEMBRA, FONDOS, INSPRACTMAQ_SIEMBRA, ENCUESTAS_CONTESTADAS)
    },
}
