"""patitas: a Spark-native warehouse for an animal-shelter network.

Raw operational exports (people, animals, movements, veterinary visits,
donations, sites and reference data) are cleansed, historised and published
as a star schema with data-quality checks and business reports.
"""

__version__ = "0.1.0"
