"""Expected column types for jobs checked against reference SQL, which only verifies their values."""

_STATISTICS_GROUP_TYPES = (
    "double double int int int double double double bigint int double double bigint int"
)
_STATISTICS_TYPES = f"{_STATISTICS_GROUP_TYPES} {_STATISTICS_GROUP_TYPES}"
