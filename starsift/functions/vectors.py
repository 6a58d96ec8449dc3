"""Access to MLlib vectors from SQL, without converting sparse ones to dense arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_indices(vector: Column | str) -> Column:
    """Return the stored indices of a sparse vector in ascending order."""
    return F.unwrap_udt(vector)["indices"]


def vector_values(vector: Column | str) -> Column:
    """Return all values of a dense vector, or a sparse vector's stored values in index order."""
    return F.unwrap_udt(vector)["values"]
