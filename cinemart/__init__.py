"""cinemart: film and TV catalogue analytics on Spark.

Raw catalogue dumps and a viewing diary are cleaned into typed staging tables,
rebuilt into nine denormalised marts, and queried by reports, search,
recommendation, data-quality and export jobs. Every job is a function of
DataFrames, so Catalyst sees one plan from the raw scan to the result.
"""

__all__ = ["Catalogue"]


def __getattr__(name):
    if name == "Catalogue":
        from cinemart.catalogue import Catalogue

        return Catalogue
    raise AttributeError(name)
