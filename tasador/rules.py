"""Listing vocabularies: the rule tables the cleaning jobs apply.

Kept as data so the operators stay generic. The labels are Spanish because
the output tables and dashboards use them.
"""

from __future__ import annotations

# Condition labels and the lower-cased, untrimmed spellings that map to each.
CONDITION_SYNONYMS: list[tuple[str, list[str]]] = [
    ("Excelente", ["excelente", "impecable", "premium", "perfecto"]),
    ("Muy Bueno", ["muy bueno", "muy_bueno", "muy buen estado"]),
    ("Bueno", ["bueno", "estandar", "habitable"]),
    ("A Refaccionar", ["a_refaccionar", "a refaccionar", "a_reciclar", "reciclado"]),
    ("A Estrenar", ["a_estrenar", "a estrenar", "nuevo"]),
]
NOT_SPECIFIED = "No Especificado"

# District rules in priority order: (label, word sequences). A rule matches
# when one of its word sequences occurs in order anywhere in the zone text.
DISTRICT_RULES: list[tuple[str, list[str]]] = [
    # Capital
    ("capital federal", ["capital", "caba"]),
    # North suburbs
    ("vicente lopez", ["vicente lopez"]),
    ("san isidro", ["san isidro"]),
    ("san fernando", ["san fernando"]),
    ("tigre", ["tigre"]),
    ("general san martin", ["san martin"]),
    ("san miguel", ["san miguel"]),
    ("malvinas argentinas", ["malvinas"]),
    ("escobar", ["escobar"]),
    ("pilar", ["pilar"]),
    ("jose c paz", ["jose c paz"]),
    # West suburbs
    ("moron", ["moron", "castelar"]),
    ("tres de febrero", ["tres febrero", "caseros"]),
    ("hurlingham", ["hurlingham"]),
    ("ituzaingo", ["ituzaingo"]),
    ("la matanza", ["matanza"]),
    ("merlo", ["merlo"]),
    ("moreno", ["moreno"]),
    ("general rodriguez", ["general rodriguez"]),
    ("marcos paz", ["marcos paz"]),
    ("lujan", ["lujan"]),
    # South suburbs
    ("avellaneda", ["avellaneda"]),
    ("lanus", ["lanus"]),
    ("lomas de zamora", ["lomas zamora"]),
    ("quilmes", ["quilmes"]),
    ("almirante brown", ["almirante brown"]),
    ("esteban echeverria", ["esteban echeverria"]),
    ("ezeiza", ["ezeiza"]),
    ("berazategui", ["berazategui"]),
    ("florencio varela", ["florencio varela"]),
    ("la plata", ["la plata"]),
    ("berisso", ["berisso"]),
    ("ensenada", ["ensenada"]),
    ("san vicente", ["san vicente"]),
    ("presidente peron", ["presidente peron"]),
    ("canuelas", ["canuelas"]),
]

# Region rules in priority order, chosen independently of the district.
REGION_RULES: list[tuple[str, list[str]]] = [
    ("capital federal", ["capital", "caba"]),
    ("gba zona norte", ["norte"]),
    ("gba zona oeste", ["oeste"]),
    ("gba zona sur", ["sur"]),
]
UNKNOWN_AREA = "no especifica"

# Currency tokens: a lower-cased currency containing any admissible token is
# accepted; one containing a pesos token is converted at the peso rate.
ADMISSIBLE_CURRENCY_TOKENS = ["dolares", "us", "pesos", "ars"]
PESOS_TOKENS = ["pesos", "ars"]
OPERATIONS = ["alquiler", "venta"]
SALE, RENT = "venta", "alquiler"

# Garage flag: these exact texts, or these texts in any case, mean true.
GARAGE_TRUE_EXACT = ["tiene", "1"]
GARAGE_TRUE_ANY_CASE = ["true"]

# Age in years outside this inclusive range, or unreadable, becomes the sentinel.
AGE_RANGE = (0, 150)
AGE_SENTINEL = 999

# Room buckets: [1, 10) keeps the rounded number, [10, 20] becomes "10+".
ROOMS_TOP_BUCKET = "10+"

# NULL-share advice, tested on the share rounded to 2 places.
NULL_FLAG_HIGH = "Descartar o Imputar en Silver (>50% null)"
NULL_FLAG_SOME = "Imputar o Filtrar"
NULL_FLAG_CLEAN = "Limpia / Clave"

# Zone dimension attributes.
CAPITAL_REGION = "capital federal"
CITY_CAPITAL, CITY_SUBURBS = "CABA", "GBA"
PROVINCE, COUNTRY = "Buenos Aires", "Argentina"

# Coarse exploration path: exact currency codes and the rounding to tens.
COARSE_CURRENCIES = ["ARS", "USD"]
COARSE_PESOS = "ARS"
