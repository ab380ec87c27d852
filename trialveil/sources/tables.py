"""Logical names of job input tables. Use a ``Renamed`` store to map them to physical names."""

DEMOGRAPHICS = "demographics"
DEMOGRAPHICS_SOURCES = ("dm_source1", "dm_source2", "dm_source3")
EVENT_SOURCES = ("ae_source1", "ae_source2", "ae_source3")
LAB_RESULTS = "lab_results"
SUBJECT_TABLES = (DEMOGRAPHICS, *DEMOGRAPHICS_SOURCES, *EVENT_SOURCES, LAB_RESULTS)

# MAIN_EVENTS includes subject age and sex. PAPER_EVENTS is transcribed from paper forms and
# includes narratives. NAMED_DEMOGRAPHICS includes names and birth dates.
MAIN_EVENTS = "ae_source1"
PAPER_EVENTS = "ae_source3"
NAMED_DEMOGRAPHICS = "dm_source3"

MASK_RULES = "mask_rules"
CATALOG_TABLES = "catalog_tables"
CATALOG_COLUMNS = "catalog_columns"

# The catalog schema that lists the tables to be masked.
SOURCE_SCHEMA = "newdata"
