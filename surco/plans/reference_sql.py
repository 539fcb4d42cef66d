"""Reference SQL (DuckDB dialect) stating what the main jobs return.

Each constant is one query over the raw exports registered as views under
their table names.  They are written as plain joins, window ranking and
unions, independently of the Spark operators, so the tests can compare the two
results on real data.  They describe a first run on an empty store.
"""

from __future__ import annotations

from surco.plans.checks import DUPLICATE_EXPORT_ROWS, OPTION_DRIFT_ROWS, REGISTER_COVERAGE_ROWS
from surco.plans.custom import VISIT_OUTCOME_ROWS
from surco.plans.reports import ANSWER_CONFLICT_ROWS, COMPLETION_BY_WEEK_ROWS, PRODUCER_HISTORY_ROWS, PRODUCER_PLACES_ROWS
from surco.plans.survey import CATEGORY_IDS, CAUSE_GROUPS, CAUSE_OTHER, CURRENT_QUESTIONNAIRE, RESOURCE_KINDS

Q = CURRENT_QUESTIONNAIRE
C = CATEGORY_IDS


def _list(col: str) -> str:
    """DuckDB expression parsing array text such as {3,1,NULL} into INTEGER[]."""
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '{{}}' THEN []::INTEGER[] "
        f"ELSE list_transform(string_split(substr({col}, 2, length({col}) - 2), ','), "
        f"lambda e: CASE WHEN e = 'NULL' THEN NULL ELSE CAST(e AS INTEGER) END) END)"
    )


COMPLETED = "(coalesce(resultado = 1, false) OR coalesce(resultadost = 1, false))"
DEP_FIX = "(CASE WHEN r.departamento = 'PE�ASCO' THEN 'PEÑASCO' ELSE r.departamento END)"
MUN_FIX = "(CASE WHEN r.municipio = 'ALDEA LA MU�ECA' THEN 'ALDEA LA MUÑECA' ELSE r.municipio END)"


def _gps(member: str) -> str:
    return f"TRY_CAST(json_extract_string(geo_est, '$.{member}') AS DECIMAL(38,12))"


def _fits(expr: str, integer_digits: int, scale: int) -> str:
    return f"({expr} IS NULL OR abs(round({expr}, {scale})) < {10 ** integer_digits})"


CATALOG_CTES = f"""
dep AS (
  SELECT value AS IdDepto, text AS Departamento FROM category_options
  WHERE questionnaireid = '{Q}' AND categoriesid = '{C["department"]}'
),
mun AS (
  SELECT value AS IdMunicipio,
         CASE WHEN text = 'ALDEA LA MU�ECA' THEN 'ALDEA LA MUÑECA' ELSE text END AS Municipio,
         parentvalue AS IdDepto
  FROM category_options
  WHERE questionnaireid = '{Q}' AND categoriesid = '{C["municipality"]}'
    AND parentvalue IS NOT NULL AND parentvalue IN (SELECT IdDepto FROM dep)
)"""

HEADER_CTES = f"""{CATALOG_CTES},
cand AS (
  SELECT r.*, d.IdDepto AS dep_id, m.IdMunicipio AS mun_id, m.IdDepto AS mun_dep
  FROM responses r
  LEFT JOIN dep d ON d.Departamento = {DEP_FIX}
  LEFT JOIN mun m ON m.Municipio = {MUN_FIX}
  WHERE {COMPLETED} AND r.interview__id IN (SELECT interviewid FROM interview_register)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY interview__id
    ORDER BY fecha_entr DESC NULLS LAST,
             CASE WHEN mun_dep = dep_id THEN 0 ELSE 1 END,
             mun_id ASC NULLS LAST,
             resultado ASC NULLS LAST) AS rn
  FROM cand
),
typo AS (
  SELECT *,
    CASE WHEN tipo_pro IS NULL AND tipo_prost IS NOT NULL THEN tipo_prost
         WHEN tipo_prost IS NULL AND tipo_pro IS NOT NULL THEN tipo_pro
         WHEN tipo_pro = tipo_prost THEN tipo_pro ELSE 0 END AS typ,
    CASE WHEN dirigida IS NULL AND dirigidast IS NOT NULL THEN dirigidast
         WHEN dirigidast IS NULL AND dirigida IS NOT NULL THEN dirigida
         WHEN dirigida = dirigidast THEN dirigida ELSE 0 END AS resp,
    {_list("otros_robros")} AS otros
  FROM ranked WHERE rn = 1
),
header_batch AS (
  SELECT interview__id AS IdPortada,
         CAST(year(fecha_entr) AS INTEGER) AS Anio,
         folio AS IdFolio,
         fecha_entr AS FechaEntrevista,
         {_gps("Altitude")} AS alt, {_gps("Latitude")} AS lat, {_gps("Longitude")} AS lon, {_gps("Accuracy")} AS acc,
         CASE paquete WHEN 1 THEN true WHEN 2 THEN false END AS Recibepqtmag,
         dep_id AS IdDeptoexplt, mun_id AS IdMunicipioexp, resultado AS ResultadoEntrevista,
         CASE WHEN otros IS NULL THEN 'No Definido'
              ELSE '[' || array_to_string(list_filter(otros, lambda x: x IS NOT NULL), ', ') || ']' END AS OtrosRubros,
         CASE typ WHEN 1 THEN 'Productor Comercial' WHEN 2 THEN 'Productor de Subsistencia' ELSE 'No Definido' END
           AS TipologiaProductor,
         CAST(resp AS VARCHAR) AS EncRealizadaA
  FROM typo
),
portada AS (
  SELECT IdPortada, Anio, IdFolio, FechaEntrevista,
         CAST(round(alt, 6) AS DECIMAL(9,6)) AS Altitud, CAST(round(lat, 6) AS DECIMAL(9,6)) AS Latitud,
         CAST(round(lon, 6) AS DECIMAL(9,6)) AS Longitud, CAST(round(acc, 6) AS DECIMAL(9,6)) AS "Precision",
         Recibepqtmag, IdDeptoexplt, IdMunicipioexp, ResultadoEntrevista, OtrosRubros, TipologiaProductor, EncRealizadaA
  FROM header_batch
  WHERE Anio IS NOT NULL AND IdFolio IS NOT NULL AND IdDeptoexplt IS NOT NULL AND IdMunicipioexp IS NOT NULL
    AND ResultadoEntrevista IS NOT NULL AND length(OtrosRubros) <= 500 AND length(IdPortada) <= 50
    AND {_fits("alt", 3, 6)} AND {_fits("lat", 3, 6)} AND {_fits("lon", 3, 6)} AND {_fits("acc", 3, 6)}
)"""

INTERVIEW_HEADERS = f"WITH {HEADER_CTES}\nSELECT * FROM portada"

PRODUCER_ROWS = f"""WITH {CATALOG_CTES},
cand AS (
  SELECT r.*, d.IdDepto AS dep_id, m.IdMunicipio AS mun_id, m.IdDepto AS mun_dep
  FROM responses r
  LEFT JOIN dep d ON d.Departamento = {DEP_FIX}
  LEFT JOIN mun m ON m.Municipio = {MUN_FIX}
  WHERE {COMPLETED}
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY folio
    ORDER BY fecha_entr DESC NULLS LAST, interview__id ASC,
             CASE WHEN mun_dep = dep_id THEN 0 ELSE 1 END, mun_id ASC NULLS LAST) AS rn
  FROM cand
),
kept AS (
  SELECT folio AS IdFolio, dep_id AS IdDepto, mun_id AS IdMunicipio, CAST(year(fecha_entr) AS INTEGER) AS Anio,
         CASE WHEN tipo_prod = '1' THEN 'Productor Comercial' WHEN tipo_prod = '2' THEN 'Productor de Subsistencia'
              ELSE 'No Definido' END AS TipologiaProd,
         {_gps("Altitude")} AS alt, {_gps("Latitude")} AS lat, {_gps("Longitude")} AS lon
  FROM ranked WHERE rn = 1
)
SELECT IdFolio, IdDepto, IdMunicipio, Anio, TipologiaProd,
       CAST(round(alt, 6) AS DECIMAL(9,6)) AS Altitud, CAST(round(lat, 6) AS DECIMAL(9,6)) AS Latitud,
       CAST(round(lon, 6) AS DECIMAL(9,6)) AS Longitud
FROM kept
WHERE IdFolio IS NOT NULL AND IdDepto IS NOT NULL AND IdMunicipio IS NOT NULL AND Anio IS NOT NULL
  AND {_fits("alt", 3, 6)} AND {_fits("lat", 3, 6)} AND {_fits("lon", 3, 6)}"""

CHOSEN_CAUSES = f"""WITH {HEADER_CTES},
causes AS (SELECT value AS IdCausa FROM category_options WHERE questionnaireid = '{Q}' AND categoriesid = '{C["cause"]}'),
rows_ AS (
  SELECT interview__id AS IdPortada, unnest({_list("resul")}) AS IdCausa
  FROM responses WHERE {COMPLETED}
)
SELECT IdPortada, IdCausa FROM rows_
WHERE IdPortada IN (SELECT IdPortada FROM portada) AND IdCausa IN (SELECT IdCausa FROM causes)"""

PREVIOUS_CYCLE_AREAS = f"""WITH {HEADER_CTES},
rows_ AS (
  SELECT interview__id AS IdPortada, fecha_entr AS Fecha, g AS IdGrano,
    CAST(coalesce(CASE g WHEN 1 THEN areamaiz WHEN 2 THEN areafrijol WHEN 3 THEN areasorgo WHEN 4 THEN areaarroz END, 0)
         AS DECIMAL(38,12)) AS area,
    CAST(coalesce(CASE g WHEN 1 THEN produccionmaiz WHEN 2 THEN produccionfrijol WHEN 3 THEN produccionsorgo
                         WHEN 4 THEN produccionarroz END, 0) AS DECIMAL(38,12)) AS prod,
    CAST(compareapc AS VARCHAR) AS Resultado
  FROM (SELECT *, unnest({_list("tipo_cul")}) AS g FROM responses WHERE {COMPLETED})
  WHERE g BETWEEN 1 AND 4
)
SELECT IdPortada, Fecha, IdGrano, CAST(round(area, 2) AS DECIMAL(6,2)) AS AreaCicloAnt,
       CAST(round(prod, 2) AS DECIMAL(6,2)) AS ProduccionCicloAnt, Resultado
FROM rows_
WHERE IdPortada IN (SELECT IdPortada FROM portada) AND {_fits("area", 4, 2)} AND {_fits("prod", 4, 2)}"""

FUNDING_ROWS = f"""WITH {HEADER_CTES},
rows_ AS (
  SELECT interview__id AS IdPortada,
         CASE credito WHEN 1 THEN true WHEN 2 THEN false END AS SolicitoCredito,
         unnest({_list("lcredito")}) AS IdOrigenCredito,
         CAST(inversionagricolaactual AS DECIMAL(38,12)) AS inv,
         CASE remesa WHEN 1 THEN true WHEN 2 THEN false END AS RecibeRemesa,
         porc_rem AS IdIntervalo, pais AS IdPais
  FROM responses WHERE {COMPLETED}
)
SELECT IdPortada, SolicitoCredito, IdOrigenCredito, CAST(round(inv, 2) AS DECIMAL(10,2)) AS InversionCredito,
       RecibeRemesa, IdIntervalo, IdPais
FROM rows_
WHERE IdPortada IN (SELECT IdPortada FROM portada) AND {_fits("inv", 8, 2)}
  AND (IdOrigenCredito IS NULL OR CAST(IdOrigenCredito AS VARCHAR) IN (SELECT code FROM code_lists WHERE catalog = 'credit_source'))
  AND (IdIntervalo IS NULL OR CAST(IdIntervalo AS VARCHAR) IN (SELECT code FROM code_lists WHERE catalog = 'remittance_band'))
  AND (IdPais IS NULL OR IdPais IN (SELECT value FROM category_options WHERE questionnaireid = '{Q}' AND categoriesid = '{C["country"]}'))"""

RESOURCE_ROWS = f"""WITH {HEADER_CTES},
opts AS (
  SELECT CASE categoriesid WHEN '{C["input"]}' THEN 'Insumos' WHEN '{C["machine"]}' THEN 'Maquinaria y equipo'
              ELSE 'Practicas' END AS tipo, value, text
  FROM category_options
  WHERE questionnaireid = '{Q}' AND categoriesid IN ('{C["input"]}', '{C["machine"]}', '{C["practice"]}')
),
chosen AS (
  SELECT interview__id, 'Insumos' AS tipo, unnest({_list("insumos")}) AS code FROM responses WHERE {COMPLETED}
  UNION ALL
  SELECT interview__id, 'Maquinaria y equipo', unnest({_list("equipo_y_maquinaria")}) FROM responses WHERE {COMPLETED}
  UNION ALL
  SELECT interview__id, 'Practicas', unnest({_list("practicas")}) FROM responses WHERE {COMPLETED}
),
labelled AS (
  SELECT c.interview__id, c.tipo,
         CASE WHEN strpos(o.text, chr(10)) > 0
              THEN substr(o.text, 1, strpos(o.text, chr(10)) - 1) || ' ' || substr(o.text, strpos(o.text, chr(10)) + 1)
              ELSE o.text END AS label
  FROM chosen c JOIN opts o ON o.tipo = c.tipo AND o.value = c.code
)
SELECT l.interview__id AS IdPortada, CAST(r.code AS INTEGER) AS IdInsPracMaq
FROM labelled l JOIN code_lists r ON r.catalog = 'resource' AND r.label = l.label AND r.kind = l.tipo
WHERE l.interview__id IN (SELECT IdPortada FROM portada)"""

SOWING_PLAN_ROWS = f"""WITH {HEADER_CTES},
seeds AS (
  SELECT interview__id, 1 AS g, {_list("roster__vector")} AS v, aream AS area, produccionm AS prod FROM rsemillam
  UNION ALL SELECT interview__id, 2, {_list("roster__vector")}, areaf, produccionf FROM rsemillaf
  UNION ALL SELECT interview__id, 3, {_list("roster__vector")}, areas, produccions FROM rsemillas
  UNION ALL SELECT interview__id, 4, {_list("roster__vector")}, areaa, producciona FROM rsemillaa
),
plots AS (
  SELECT interview__id, 1 AS g, depto_explosm AS depto, munic_explosm AS munic FROM rmaiz
  UNION ALL SELECT interview__id, 2, depto_explosf, munic_explosf FROM rfrijol
  UNION ALL SELECT interview__id, 3, depto_exploss, munic_exploss FROM rsorgo
  UNION ALL SELECT interview__id, 4, depto_explosa, munic_explosa FROM rarroz
),
expected AS (
  SELECT interview__id, g,
         CASE g WHEN 1 THEN num_expl_agricm WHEN 2 THEN num_expl_agricf WHEN 3 THEN num_expl_agrics
                WHEN 4 THEN num_expl_agrica END AS numexp
  FROM (SELECT * FROM responses WHERE {COMPLETED})
  JOIN (SELECT interview__id, unnest({_list("expec")}) AS g FROM responses) USING (interview__id)
  WHERE g BETWEEN 1 AND 4
),
roster_rows AS (
  SELECT s.interview__id, s.g, e.numexp, p.depto, p.munic,
         CASE WHEN len(s.v) >= 2 THEN s.v[2] END AS season, CASE WHEN len(s.v) >= 3 THEN s.v[3] END AS seed,
         s.area, s.prod
  FROM seeds s JOIN plots p ON p.interview__id = s.interview__id AND p.g = s.g
  JOIN expected e ON e.interview__id = s.interview__id AND e.g = s.g
),
odep AS (SELECT value, text FROM category_options WHERE questionnaireid = '{Q}' AND categoriesid = '{C["department"]}'),
omun AS (SELECT value, text, parentvalue FROM category_options WHERE questionnaireid = '{Q}' AND categoriesid = '{C["municipality"]}'),
pkg AS (
  SELECT interview__id, 1 AS g, 120 AS seed, semilla_maiz AS area, departamento, municipio, lugar_sede, depto_sede, mun_sede
  FROM responses WHERE {COMPLETED} AND semilla_maiz > 0
  UNION ALL
  SELECT interview__id, 2, 121, semilla_frijol, departamento, municipio, lugar_sede, depto_sede, mun_sede
  FROM responses WHERE {COMPLETED} AND semilla_frijol > 0
),
pkg_rows AS (
  SELECT k.interview__id, k.g, 1 AS numexp,
    CASE WHEN coalesce(k.lugar_sede, 1) = 1 THEN d.value
         ELSE (SELECT max(value) FROM odep WHERE value = k.depto_sede) END AS depto,
    CASE WHEN coalesce(k.lugar_sede, 1) = 1 THEN m.value
         ELSE (SELECT max(value) FROM omun WHERE value = k.mun_sede) END AS munic,
    7 AS season, k.seed, k.area, 0.0 AS prod
  FROM pkg k
  LEFT JOIN odep d ON d.text = replace(k.departamento, '�', 'Ñ')
  LEFT JOIN omun m ON m.text = k.municipio AND m.parentvalue = d.value
),
all_rows AS (SELECT * FROM roster_rows UNION ALL SELECT * FROM pkg_rows),
clean AS (
  SELECT interview__id AS IdPortada, g AS IdGrano, numexp, depto AS IdDeptoexp, munic AS IdMuniexp,
    CASE WHEN seed BETWEEN 101 AND 109 THEN 1 WHEN seed BETWEEN 201 AND 209 THEN 2 WHEN seed BETWEEN 301 AND 309 THEN 3
         WHEN seed BETWEEN 410 AND 411 THEN 4 WHEN seed BETWEEN 510 AND 511 THEN 5 WHEN seed BETWEEN 610 AND 611 THEN 6
         ELSE season END AS IdEpoca,
    CASE WHEN seed IN (108, 201, 208, 301, 308) THEN 101 WHEN seed IN (202, 302) THEN 102
         WHEN seed IN (109, 203, 209, 303, 309, 411, 511, 611) THEN 103 WHEN seed IN (204, 304) THEN 104
         WHEN seed IN (205, 305) THEN 105 WHEN seed IN (206, 306) THEN 106
         WHEN seed IN (107, 207, 307, 410, 510, 610) THEN 109 ELSE seed END AS IdSemilla,
    CAST(area AS DECIMAL(38,12)) AS a, CAST(prod AS DECIMAL(38,12)) AS p
  FROM all_rows WHERE seed IS NOT NULL
)
SELECT IdPortada, IdGrano, numexp, IdDeptoexp, IdMuniexp, IdEpoca, IdSemilla,
       CAST(round(a, 2) AS DECIMAL(6,2)) AS Area, CAST(round(p, 2) AS DECIMAL(6,2)) AS Produccion
FROM clean
WHERE IdPortada IN (SELECT IdPortada FROM portada)
  AND numexp IS NOT NULL AND IdDeptoexp IS NOT NULL AND IdMuniexp IS NOT NULL AND a IS NOT NULL
  AND IdDeptoexp IN (SELECT IdDepto FROM dep) AND IdMuniexp IN (SELECT IdMunicipio FROM mun)
  AND CAST(IdEpoca AS VARCHAR) IN (SELECT code FROM code_lists WHERE catalog = 'season')
  AND CAST(IdSemilla AS VARCHAR) IN (SELECT code FROM code_lists WHERE catalog = 'seed')
  AND {_fits("a", 4, 2)} AND {_fits("p", 4, 2)}"""

# Declared plot counts of expected crops against the plot rows each crop's roster exported.
PLOT_COUNT_MISMATCHES = f"""
WITH expected AS (
  SELECT DISTINCT interview__id, g AS crop,
         CAST(CASE g WHEN 1 THEN num_expl_agricm WHEN 2 THEN num_expl_agricf
                     WHEN 3 THEN num_expl_agrics WHEN 4 THEN num_expl_agrica END AS INTEGER) AS declared
  FROM (SELECT *, unnest({_list("expec")}) AS g FROM responses WHERE {COMPLETED})
  WHERE g BETWEEN 1 AND 4
), plots AS (
  SELECT 1 AS crop, interview__id, COUNT(*) AS n FROM rmaiz GROUP BY interview__id
  UNION ALL SELECT 2, interview__id, COUNT(*) FROM rfrijol GROUP BY interview__id
  UNION ALL SELECT 3, interview__id, COUNT(*) FROM rsorgo GROUP BY interview__id
  UNION ALL SELECT 4, interview__id, COUNT(*) FROM rarroz GROUP BY interview__id
)
SELECT e.interview__id, e.crop, e.declared, coalesce(p.n, 0) AS plot_rows
FROM expected e LEFT JOIN plots p ON p.crop = e.crop AND p.interview__id = e.interview__id
WHERE e.declared IS NULL OR e.declared <> coalesce(p.n, 0)
"""

# Roster rows that no sowing row can use, counted per roster table and reason.
ORPHAN_ROSTER_COUNTS = f"""
WITH rosters AS (
  SELECT 'rmaiz' AS tbl, 1 AS crop, interview__id FROM rmaiz
  UNION ALL SELECT 'rsemillam', 1, interview__id FROM rsemillam
  UNION ALL SELECT 'rfrijol', 2, interview__id FROM rfrijol
  UNION ALL SELECT 'rsemillaf', 2, interview__id FROM rsemillaf
  UNION ALL SELECT 'rsorgo', 3, interview__id FROM rsorgo
  UNION ALL SELECT 'rsemillas', 3, interview__id FROM rsemillas
  UNION ALL SELECT 'rarroz', 4, interview__id FROM rarroz
  UNION ALL SELECT 'rsemillaa', 4, interview__id FROM rsemillaa
), done AS (
  SELECT DISTINCT interview__id FROM responses WHERE {COMPLETED}
), expected AS (
  SELECT DISTINCT interview__id, g AS crop FROM (SELECT interview__id, unnest({_list("expec")}) AS g FROM responses)
  WHERE g IS NOT NULL
), tagged AS (
  SELECT r.tbl,
         CASE WHEN d.interview__id IS NULL THEN 'no_completed_interview'
              WHEN e.interview__id IS NULL THEN 'crop_not_expected' END AS reason
  FROM rosters r
  LEFT JOIN done d ON d.interview__id = r.interview__id
  LEFT JOIN expected e ON e.interview__id = r.interview__id AND e.crop = r.crop
)
SELECT tbl, reason, COUNT(*) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY tbl, reason
"""

# Credit sources among the interviews stored in the funding table.
CREDIT_SOURCE_SHARE_ROWS = f"""
WITH f AS (SELECT * FROM ({FUNDING_ROWS}) x)
SELECT IdOrigenCredito,
       COUNT(DISTINCT IdPortada) AS interviews,
       CAST(COUNT(DISTINCT IdPortada) AS DOUBLE) / (SELECT COUNT(DISTINCT IdPortada) FROM f) AS share,
       COUNT(DISTINCT IdPortada) FILTER (WHERE SolicitoCredito) AS solicited
FROM f
GROUP BY IdOrigenCredito
"""

# Remittance receivers per sending country and band, each interview once.
REMITTANCE_ROWS = f"""
WITH f AS (SELECT * FROM ({FUNDING_ROWS}) x WHERE RecibeRemesa),
a AS (SELECT IdPais, IdIntervalo, COUNT(DISTINCT IdPortada) AS interviews FROM f GROUP BY IdPais, IdIntervalo),
b AS (
  SELECT IdPais, IdIntervalo, CAST(SUM(InversionCredito) AS DECIMAL(20,2)) AS investment
  FROM (SELECT DISTINCT IdPais, IdIntervalo, IdPortada, InversionCredito FROM f) d
  GROUP BY IdPais, IdIntervalo
)
SELECT a.IdPais, a.IdIntervalo, a.interviews, b.investment
FROM a JOIN b ON a.IdPais IS NOT DISTINCT FROM b.IdPais AND a.IdIntervalo IS NOT DISTINCT FROM b.IdIntervalo
"""

# Answer codes missing from their question's code list, over every export row.
_MULTI = [("resul", "cause"), ("insumos", "input"), ("practicas", "practice"), ("equipo_y_maquinaria", "machine"),
          ("otros_robros", "activity"), ("lcredito", "credit_source"), ("tipo_cul", "crop"), ("expec", "crop")]
_SCALAR = [("pais", "country"), ("porc_rem", "remittance_band")]
_OPTION_LISTS = ["cause", "input", "practice", "machine", "activity", "country"]
UNKNOWN_CODE_COUNTS = (
    "WITH ans AS (\n  "
    + "\n  UNION ALL ".join(
        [f"SELECT '{q}' AS question, '{lst}' AS list, unnest({_list(q)}) AS code FROM responses" for q, lst in _MULTI]
        + [f"SELECT '{q}', '{lst}', {q} FROM responses" for q, lst in _SCALAR]
    )
    + "\n), lists AS (\n  "
    + "\n  UNION ALL ".join(
        [f"SELECT '{lst}' AS list, value AS code FROM category_options WHERE questionnaireid = '{Q}' AND categoriesid = '{C[lst]}'"
         for lst in _OPTION_LISTS]
        + ["SELECT catalog, TRY_CAST(code AS INTEGER) FROM code_lists WHERE catalog IN ('credit_source', 'remittance_band', 'crop')"]
    )
    + "\n)\nSELECT question, code, COUNT(*) AS occurrences FROM ans\n"
    + "WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lists l WHERE l.list = ans.list AND l.code = ans.code)\n"
    + "GROUP BY question, code\n"
)

# Options chosen in multi-select answers of completed rows, with their labels.
ANSWER_FREQUENCY_ROWS = (
    f"WITH c AS (SELECT row_number() OVER () AS rid, * FROM responses WHERE {COMPLETED}),\nans AS (\n  "
    + "\n  UNION ALL ".join(
        f"SELECT rid, '{q}' AS question, '{lst}' AS list, unnest({_list(q)}) AS code FROM c" for q, lst in _MULTI
    )
    + "\n), lists AS (\n  "
    + "\n  UNION ALL ".join(
        [f"SELECT '{lst}' AS list, value AS code, text AS label FROM category_options "
         f"WHERE questionnaireid = '{Q}' AND categoriesid = '{C[lst]}'" for lst in _OPTION_LISTS]
        + ["SELECT catalog, TRY_CAST(code AS INTEGER), label FROM code_lists WHERE catalog IN ('credit_source', 'remittance_band', 'crop')"]
    )
    + "\n), counted AS (\n"
    + "  SELECT question, list, code, COUNT(DISTINCT rid) AS choosers, COUNT(*) AS mentions FROM ans\n"
    + "  WHERE code IS NOT NULL GROUP BY question, list, code\n)\n"
    + "SELECT question, c.code, label, choosers, mentions FROM counted c JOIN lists l ON l.list = c.list AND l.code = c.code\n"
)

# Headline estimate over the sowing rows of a first run.
EXPECTED_AREA_ROWS = f"""
SELECT IdGrano, IdDeptoexp, IdEpoca,
       CAST(SUM(Area) AS DECIMAL(16,2)) AS area, CAST(SUM(Produccion) AS DECIMAL(16,2)) AS production,
       COUNT(*) AS rows, COUNT(DISTINCT IdPortada) AS interviews
FROM ({SOWING_PLAN_ROWS}) s
GROUP BY IdGrano, IdDeptoexp, IdEpoca
"""

# Area per canonical seed with its share of the crop's area.
SEED_MIX_ROWS = f"""
WITH per_seed AS (
  SELECT IdGrano, IdSemilla, CAST(SUM(Area) AS DECIMAL(16,2)) AS area FROM ({SOWING_PLAN_ROWS}) s GROUP BY IdGrano, IdSemilla
)
SELECT IdGrano, IdSemilla, area,
       CASE WHEN SUM(area) OVER (PARTITION BY IdGrano) <> 0
            THEN CAST(area AS DOUBLE) / CAST(SUM(area) OVER (PARTITION BY IdGrano) AS DOUBLE) END AS share
FROM per_seed
"""

# Production per unit area by crop and season, over rows with an area and a production.
YIELD_ROWS = f"""
WITH s AS MATERIALIZED ({SOWING_PLAN_ROWS}),
agg AS (
  SELECT IdGrano, IdEpoca, CAST(SUM(Area) AS DECIMAL(16,2)) AS area, CAST(SUM(Produccion) AS DECIMAL(16,2)) AS production,
         COUNT(*) AS rows
  FROM s WHERE Area > 0 AND Produccion IS NOT NULL
  GROUP BY IdGrano, IdEpoca
)
SELECT IdGrano, IdEpoca, area, production, CAST(production AS DOUBLE) / CAST(area AS DOUBLE) AS yield, rows FROM agg
"""

# Producers per department and typology.
TYPOLOGY_COUNTS = f"""
SELECT IdDepto, TipologiaProd, COUNT(*) AS producers FROM ({PRODUCER_ROWS}) p GROUP BY IdDepto, TipologiaProd
"""

# Share of each department's headers using each input, machine or practice.
ADOPTION_RATES = f"""
WITH h AS MATERIALIZED (SELECT IdPortada, IdDeptoexplt AS IdDepto FROM ({INTERVIEW_HEADERS}) x),
r AS MATERIALIZED ({RESOURCE_ROWS}),
per AS (SELECT IdDepto, COUNT(*) AS headers FROM h GROUP BY IdDepto),
u AS (SELECT h.IdDepto, r.IdInsPracMaq, COUNT(DISTINCT r.IdPortada) AS users FROM r JOIN h USING (IdPortada) GROUP BY h.IdDepto, r.IdInsPracMaq)
SELECT u.IdDepto, u.IdInsPracMaq, u.users, per.headers, CAST(u.users AS DOUBLE) / per.headers AS rate
FROM u JOIN per ON u.IdDepto = per.IdDepto
"""

# Expected against last cycle's area per crop and interview department.
AREA_CHANGE_ROWS = f"""
WITH h AS MATERIALIZED (SELECT IdPortada, IdDeptoexplt AS IdDepto FROM ({INTERVIEW_HEADERS}) x),
s AS MATERIALIZED ({SOWING_PLAN_ROWS}),
c AS MATERIALIZED ({PREVIOUS_CYCLE_AREAS}),
e AS (SELECT s.IdGrano, h.IdDepto, SUM(s.Area) AS expected FROM s JOIN h USING (IdPortada) GROUP BY s.IdGrano, h.IdDepto),
p AS (SELECT c.IdGrano, h.IdDepto, SUM(c.AreaCicloAnt) AS previous FROM c JOIN h USING (IdPortada) GROUP BY c.IdGrano, h.IdDepto),
b AS (
  SELECT coalesce(e.IdGrano, p.IdGrano) AS IdGrano, coalesce(e.IdDepto, p.IdDepto) AS IdDepto,
         CAST(coalesce(e.expected, 0) AS DECIMAL(16,2)) AS expected, CAST(coalesce(p.previous, 0) AS DECIMAL(16,2)) AS previous
  FROM e FULL OUTER JOIN p ON e.IdGrano = p.IdGrano AND e.IdDepto = p.IdDepto
)
SELECT IdGrano, IdDepto, expected, previous,
       CASE WHEN previous <> 0 THEN CAST(expected AS DOUBLE) / CAST(previous AS DOUBLE) - 1 END AS change
FROM b
"""

# Seed-package answers and planned package sowing per department.
PACKAGE_RECIPIENT_ROWS = f"""
WITH h AS MATERIALIZED ({INTERVIEW_HEADERS}),
s AS MATERIALIZED ({SOWING_PLAN_ROWS}),
per AS (
  SELECT IdDeptoexplt AS IdDepto, COUNT(*) AS headers, COUNT(*) FILTER (WHERE Recibepqtmag) AS said_yes
  FROM h GROUP BY IdDeptoexplt
),
pkg AS (
  SELECT h.IdDeptoexplt AS IdDepto, COUNT(DISTINCT s.IdPortada) AS n, SUM(s.Area) AS area
  FROM s JOIN h USING (IdPortada) WHERE s.IdSemilla IN (120, 121) GROUP BY h.IdDeptoexplt
)
SELECT per.IdDepto, per.headers, per.said_yes, coalesce(pkg.n, 0) AS with_package_rows,
       CAST(coalesce(pkg.area, 0) AS DECIMAL(16,2)) AS package_area
FROM per LEFT JOIN pkg ON per.IdDepto = pkg.IdDepto
"""

def _quoted(labels) -> str:
    return ", ".join("'" + label.replace("'", "''") + "'" for label in labels)


_CAUSE_TYPE = (
    "CASE "
    + " ".join(f"WHEN text IN ({_quoted(labels)}) THEN '{group}'" for group, labels in CAUSE_GROUPS.items())
    + f" ELSE '{CAUSE_OTHER}' END"
)

# The cause catalog a first run stores: current-questionnaire causes with their group.
CAUSE_CATALOG_ROWS = f"""
SELECT value AS IdCausa, text AS Causa, {_CAUSE_TYPE} AS TipoCausa
FROM category_options
WHERE questionnaireid = '{Q}' AND categoriesid = '{C["cause"]}'
  AND value IS NOT NULL AND text IS NOT NULL AND length(text) <= 250
"""

# Interviews and cause mentions per department and cause group.
CAUSE_GROUP_ROWS = f"""
WITH cs AS MATERIALIZED ({CHOSEN_CAUSES}),
cat AS MATERIALIZED ({CAUSE_CATALOG_ROWS}),
h AS MATERIALIZED (SELECT IdPortada, IdDeptoexplt AS IdDepto FROM ({INTERVIEW_HEADERS}) x)
SELECT h.IdDepto, cat.TipoCausa, COUNT(DISTINCT cs.IdPortada) AS interviews, COUNT(*) AS mentions
FROM cs JOIN cat ON cs.IdCausa = cat.IdCausa JOIN h ON h.IdPortada = cs.IdPortada
GROUP BY h.IdDepto, cat.TipoCausa
"""

# Catalogs cut from the option store (current questionnaire), as a first run stores them.
DEPARTMENT_ROWS = f"""
SELECT value AS IdDepto, text AS Departamento FROM category_options
WHERE questionnaireid = '{Q}' AND categoriesid = '{C["department"]}' AND value IS NOT NULL
  AND (text IS NULL OR length(text) <= 255)
"""
MUNICIPALITY_ROWS = f"""
SELECT value AS IdMunicipio, {MUN_FIX.replace("r.municipio", "text")} AS Municipio, parentvalue AS IdDepto
FROM category_options
WHERE questionnaireid = '{Q}' AND categoriesid = '{C["municipality"]}' AND value IS NOT NULL AND text IS NOT NULL
  AND length(text) <= 255 AND parentvalue IS NOT NULL
  AND parentvalue IN (SELECT value FROM category_options
                      WHERE questionnaireid = '{Q}' AND categoriesid = '{C["department"]}' AND value IS NOT NULL
                        AND (text IS NULL OR length(text) <= 255))
"""
COUNTRY_ROWS = f"""
SELECT value AS IdPais, text AS Pais FROM category_options
WHERE questionnaireid = '{Q}' AND categoriesid = '{C["country"]}' AND value IS NOT NULL
  AND (text IS NULL OR length(text) <= 100)
"""


def _static_rows(catalog: str, key: str, label: str, limit: int, label_required: bool, kind: str | None = None) -> str:
    """A static catalog from code_lists: integer codes, labels unchanged, contract limits applied."""
    kind_col = f", kind AS {kind}" if kind else ""
    kind_ok = f" AND (kind IS NULL OR length(kind) <= 50)" if kind else ""
    label_ok = f"label IS NOT NULL AND length(label) <= {limit}" if label_required else f"(label IS NULL OR length(label) <= {limit})"
    return (
        f"SELECT CAST(code AS INTEGER) AS {key}, label AS {label}{kind_col} FROM code_lists "
        f"WHERE catalog = '{catalog}' AND {label_ok}{kind_ok}"
    )


STATIC_CATALOG_ROWS = {
    "dim_resource": _static_rows("resource", "IdInsPracMaq", "InsPracMaq", 500, True, kind="Tipo"),
    "dim_remittance_band": _static_rows("remittance_band", "IdIntervalo", "Intervalo", 50, True),
    "dim_credit_source": _static_rows("credit_source", "IdOrigenCredito", "NombOrigen", 100, True),
    "dim_season": _static_rows("season", "IdEpoca", "Epoca", 50, False),
    "dim_seed": _static_rows("seed", "Idsemilla", "Semilla", 50, False),
    "dim_crop": _static_rows("crop", "IdGrano", "Grano", 50, False),
}

_MUN_TEXT = MUN_FIX.replace("r.municipio", "text")
_DEP_TYPED = DEP_FIX.replace("r.departamento", "departamento")
_MUN_TYPED = MUN_FIX.replace("r.municipio", "municipio")

# Municipality names listed under two or more departments, with the completed rows typing them.
AMBIGUOUS_NAME_ROWS = f"""
WITH muns AS (
  SELECT {_MUN_TEXT} AS name, parentvalue FROM category_options
  WHERE questionnaireid = '{Q}' AND categoriesid = '{C["municipality"]}'
), shared AS (
  SELECT name, list_sort(list_distinct(list(parentvalue) FILTER (WHERE parentvalue IS NOT NULL))) AS departments
  FROM muns GROUP BY name
), typed AS (
  SELECT {_MUN_TYPED} AS name, COUNT(*) AS n FROM responses WHERE {COMPLETED} GROUP BY 1
)
SELECT s.name, s.departments, coalesce(t.n, 0) AS interviews
FROM shared s LEFT JOIN typed t ON t.name = s.name
WHERE len(s.departments) >= 2
"""

# Typed place names of completed rows with no option of that exact text.
UNMATCHED_PLACE_ROWS = f"""
WITH c AS (SELECT * FROM responses WHERE {COMPLETED}),
typed AS (
  SELECT 'departamento' AS field, {_DEP_TYPED} AS value FROM c
  UNION ALL SELECT 'municipio', {_MUN_TYPED} FROM c
), known AS (
  SELECT 'departamento' AS field, text AS value FROM category_options
  WHERE questionnaireid = '{Q}' AND categoriesid = '{C["department"]}'
  UNION ALL SELECT 'municipio', {_MUN_TEXT} FROM category_options
  WHERE questionnaireid = '{Q}' AND categoriesid = '{C["municipality"]}'
)
SELECT field, value, COUNT(*) AS rows FROM typed t
WHERE value IS NULL OR NOT EXISTS (SELECT 1 FROM known k WHERE k.field = t.field AND k.value = t.value)
GROUP BY field, value
"""

# Named code lists cut from the option store in one pass; a null questionnaire matches all.
_SCOPES = [(n, Q) for n in ["department", "municipality", "country", "cause", "input", "machine", "practice"]] + [("activity", None)]
OPTION_CATALOG_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS name, questionnaireid, value, text, parentvalue FROM category_options WHERE categoriesid = '{C[name]}'"
    + (f" AND questionnaireid = '{q}'" if q else "")
    for name, q in _SCOPES
)

# Input, machine and practice options of the current questionnaire, tagged by kind.
TAGGED_RESOURCE_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{tag}' AS tipo, value, text FROM category_options WHERE questionnaireid = '{Q}' AND categoriesid = '{C[cat]}'"
    for tag, _, cat in RESOURCE_KINDS
)

def _by_plot(sql: str) -> str:
    """The sowing SQL with each seed row paired only with the plot row of its own first path element."""
    path = _list("roster__vector")
    for table in ("rmaiz", "rfrijol", "rsorgo", "rarroz"):
        sql = sql.replace(f" FROM {table}\n", f", {path}[1] AS plot FROM {table}\n", 1)
    join = "FROM seeds s JOIN plots p ON p.interview__id = s.interview__id AND p.g = s.g"
    assert sql.count(join) == 1 and sql.count("AS plot FROM") == 4
    return sql.replace(join, join + " AND p.plot = s.v[1]")


SOWING_BY_PLOT_ROWS = _by_plot(SOWING_PLAN_ROWS)

REFERENCE_SQL = {
    "option_store_drift": OPTION_DRIFT_ROWS,
    "sowing_plan_by_plot": SOWING_BY_PLOT_ROWS,
    "ambiguous_municipality_names": AMBIGUOUS_NAME_ROWS,
    "unmatched_place_names": UNMATCHED_PLACE_ROWS,
    "option_catalogs": OPTION_CATALOG_ROWS,
    "tagged_resource_options": TAGGED_RESOURCE_ROWS,
    "dim_department": DEPARTMENT_ROWS,
    "dim_municipality": MUNICIPALITY_ROWS,
    "dim_country": COUNTRY_ROWS,
    **STATIC_CATALOG_ROWS,
    "dim_cause": CAUSE_CATALOG_ROWS,
    "cause_group_counts": CAUSE_GROUP_ROWS,
    "expected_vs_previous_area": AREA_CHANGE_ROWS,
    "package_seed_recipients": PACKAGE_RECIPIENT_ROWS,
    "producer_typology_counts": TYPOLOGY_COUNTS,
    "resource_adoption_rates": ADOPTION_RATES,
    "expected_area_by_crop_place": EXPECTED_AREA_ROWS,
    "seed_mix_by_crop": SEED_MIX_ROWS,
    "yield_by_crop_season": YIELD_ROWS,
    "answer_frequencies": ANSWER_FREQUENCY_ROWS,
    "unknown_option_codes": UNKNOWN_CODE_COUNTS,
    "credit_source_shares": CREDIT_SOURCE_SHARE_ROWS,
    "remittance_by_country_band": REMITTANCE_ROWS,
    "orphan_roster_rows": ORPHAN_ROSTER_COUNTS,
    "roster_plot_count_mismatch": PLOT_COUNT_MISMATCHES,
    "producer_interview_history": PRODUCER_HISTORY_ROWS,
    "producers_with_many_places": PRODUCER_PLACES_ROWS,
    "duplicate_interview_exports": DUPLICATE_EXPORT_ROWS,
    "register_coverage": REGISTER_COVERAGE_ROWS,
    "completion_rate_by_department_week": COMPLETION_BY_WEEK_ROWS,
    "answer_version_conflicts": ANSWER_CONFLICT_ROWS,
    "run_table_job": VISIT_OUTCOME_ROWS,
    "producers": PRODUCER_ROWS,
    "interviews": INTERVIEW_HEADERS,
    "interview_causes": CHOSEN_CAUSES,
    "previous_cycle": PREVIOUS_CYCLE_AREAS,
    "farm_funding": FUNDING_ROWS,
    "interview_resources": RESOURCE_ROWS,
    "sowing_plan": SOWING_PLAN_ROWS,
}
