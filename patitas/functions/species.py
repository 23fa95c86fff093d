"""Species and sex vocabularies of the animal records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patitas.functions.text import map_synonyms

# Free-text species, first matching rule wins, on the trimmed upper-cased
# value: (LIKE patterns, class). Values matching no rule pass through.
SPECIES_RULES = [
    (["PERR%"], "PERRO"),
    (["GAT%"], "GATO"),
    (["PAJ%", "PÁJ%"], "AVE"),
    (["CON%"], "CONEJO"),
    (["HAMS%"], "HAMSTER"),
    (["PEZ", "TORT%", "DRAG%"], "EXÓTICO"),
    (["T-REX", "UNICORNIO"], "DESCONOCIDO"),
]
UNKNOWN_SPECIES = "DESCONOCIDO"

# Sex spellings of animals and of people.
ANIMAL_SEX = {"HEMBRA": ["H", "HEMBRA", "FEMENINO", "F"], "MACHO": ["M", "MACHO", "MASCULINO"]}
PERSON_GENDER = {"FEMENINO": ["FEMENINO", "F", "MUJER"], "MASCULINO": ["MASCULINO", "M", "HOMBRE"]}
UNKNOWN = "DESCONOCIDO"


def classify_species(c: Column) -> Column:
    """Species class of free text, by the ordered LIKE rules."""
    u = F.upper(F.trim(c))
    out = None
    for patterns, label in SPECIES_RULES:
        cond = None
        for p in patterns:
            m = u.like(p)
            cond = m if cond is None else (cond | m)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.coalesce(u, F.lit(UNKNOWN_SPECIES)))


def animal_sex(c: Column) -> Column:
    return map_synonyms(c, ANIMAL_SEX, UNKNOWN)


def person_gender(c: Column) -> Column:
    return map_synonyms(c, PERSON_GENDER, UNKNOWN)
