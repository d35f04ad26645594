"""placestats: Spark DataFrame analytics for geotagged photo collections.

Photos are tagged by their owners and placed at a place; places form a
hierarchy country > region > locality > neighbourhood, spelled both as a
comma-separated name (smallest unit first) and as a URL path.  The library
rolls neighbourhoods up to their localities, ranks localities by photos,
finds their characteristic tags and counts distinct photographers, plus data
quality, time-series, approximate, graph and streaming jobs over the same
tables.

Every operator is a plain function from DataFrames to DataFrames built from
Spark's built-in expressions, so Catalyst plans, prunes and pushes down the
whole chain.  Modules:

- ``placestats.functions``: column expressions (tag cleaning, roll-ups, dates)
- ``placestats.sources``: typed tables, delivered text lines, saved stage
  output, the tab-separated sink
- ``placestats.operators``: places, tags, visitors, rankings, quality,
  activity, geography, graphs, approximations, feeds
- ``placestats.plans``: the two reports and one job per query over a folder
- ``placestats.streaming``: Structured Streaming jobs over arriving lines
"""

__version__ = "0.1.0"
