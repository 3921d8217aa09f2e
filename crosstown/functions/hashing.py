"""SQL expressions for deterministic, hash-based ids and sampling."""


def hash_id(text: str) -> str:
    """Return the first eight bytes of the UTF-8 text's MD5 digest as a little-endian, signed 64-bit integer."""
    swapped_hex = f"regexp_replace(md5({text}), '^{'(..)' * 8}.*', '$8$7$6$5$4$3$2$1')"
    return f"bigint(conv({swapped_hex}, 16, -10))"


def in_sample(text: str, fraction: float, seed: int) -> str:
    """Return a predicate that deterministically samples about `fraction` of texts, regardless of partitioning."""
    hash_value = f"bigint(conv(left(md5(concat('{seed:d}:', {text})), 8), 16, 10))"
    return f"{hash_value} < {fraction * 2**32!r}D"
