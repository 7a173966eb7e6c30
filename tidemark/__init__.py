"""tidemark: Spark-native processing of periodically published time series.

Raw observation records landed from a statistics web API are parsed, validated,
reduced to the latest published vintage, checked for outliers and calendar
gaps, enriched with growth and rolling columns, fingerprinted for revision
detection and aligned into a monthly indicator panel with recession,
business-cycle and trend labels.  Every operator is a ``DataFrame -> DataFrame``
function that works on any number of series at once.
"""

__version__ = "0.1.0"
