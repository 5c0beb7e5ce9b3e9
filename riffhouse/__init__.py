"""riffhouse: a Spark-native catalogue builder for music-archive crawls.

It turns landed fetch responses and crawl checkpoint files (bands, albums,
tracks, failures) into staging tables, normalises free-text genre
descriptions into genres and career phases, loads a small warehouse in full or
incrementally, and answers analytic questions by genre, country and phase.
Every job is a DataFrame transformation that Spark partitions and shuffles.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
