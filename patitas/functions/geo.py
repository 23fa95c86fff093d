"""Spanish postal geography."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Province of each two-digit postal prefix, 01 to 52 in order.
PROVINCES = [
    "Álava", "Albacete", "Alicante", "Almería", "Ávila", "Badajoz", "Baleares",
    "Barcelona", "Burgos", "Cáceres", "Cádiz", "Castellón", "Ciudad Real",
    "Córdoba", "A Coruña", "Cuenca", "Girona", "Granada", "Guadalajara",
    "Gipuzkoa", "Huelva", "Huesca", "Jaén", "León", "Lleida", "La Rioja", "Lugo",
    "Madrid", "Málaga", "Murcia", "Navarra", "Ourense", "Asturias", "Palencia",
    "Las Palmas", "Pontevedra", "Salamanca", "Santa Cruz de Tenerife", "Cantabria",
    "Segovia", "Sevilla", "Soria", "Tarragona", "Teruel", "Toledo", "Valencia",
    "Valladolid", "Bizkaia", "Zamora", "Zaragoza", "Ceuta", "Melilla",
]

UNKNOWN_PROVINCE = "Desconocido"


def province_from_postal_code(padded_code: Column) -> Column:
    """Province named by the first two characters of a padded postal code."""
    pairs = []
    for i, name in enumerate(PROVINCES, start=1):
        pairs += [F.lit(f"{i:02d}"), F.lit(name)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, F.substring(padded_code, 1, 2)), F.lit(UNKNOWN_PROVINCE))
