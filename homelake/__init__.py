"""homelake: a Spark-native lake for weekly real-estate listing snapshots.

Layers:
  raw      - landed search pages flattened to one row per listing record and fetch day
  staged   - conformed, de-duplicated listings expanded to one row per listing per day
  curated  - daily market metrics per city and ZIP code

Every step is a DataFrame -> DataFrame operator (``homelake.operators``) or a
Column builder (``homelake.functions``); only ``homelake.sources`` performs I/O,
and ``homelake.plans`` composes them into the layer jobs.
"""

__version__ = "0.1.0"
