"""SQL predicates and helpers for doubles."""


def is_finite(*values: str) -> str:
    """Check that no value is NaN or infinite. Spark orders NaN above infinity."""
    return " AND ".join(f"abs({value}) < double('Infinity')" for value in values)


def all_finite(values: str) -> str:
    """Check that all array elements are finite. A null element yields null, which a filter also rejects."""
    return " AND ".join(
        f"NOT array_contains({values}, double('{literal}'))"
        for literal in ("NaN", "Infinity", "-Infinity")
    )


def assume_not_null(number: str) -> str:
    """Mark a numeric expression as non-nullable, which halves the code Spark generates for arithmetic."""
    return f"coalesce({number}, 0)"
