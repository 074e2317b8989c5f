"""Deterministic surrogate keys: version 5 UUIDs (RFC 4122), computed entirely in the JVM."""

from __future__ import annotations

from uuid import UUID

# UUID namespace for all shipment, status and product keys.
KEY_NAMESPACE = UUID("a9a4bcdf-4a6e-5fec-8277-66d655aae78a")


def surrogate_key(*parts: str) -> str:
    """Build a surrogate key from the parts, concatenated without a separator.

    As a result, ("ab", "c") and ("a", "bc") collide. Existing keys depend on this behavior, and
    every merge defines which row takes precedence on a collision.
    """
    return _format_as_uuid(_namespaced_sha1(parts))


def surrogate_keys_with_prefix(prefix: str, values: str) -> str:
    """Compute `surrogate_key(prefix, value)` for each string in an array, hashing each only once."""
    digests = f"transform({values}, part -> {_namespaced_sha1([prefix, 'part'])})"
    return f"transform({digests}, digest -> {_format_as_uuid('digest')})"


def _namespaced_sha1(parts: list[str] | tuple[str, ...]) -> str:
    return f"sha1(concat(X'{KEY_NAMESPACE.hex}', binary(concat({', '.join(parts)}))))"


def _format_as_uuid(digest: str) -> str:
    """Format a hex digest as a UUID, setting the version digit and the two variant bits."""
    variant = (
        f"translate(substr({digest}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab')"
    )
    return (
        f"concat(substr({digest}, 1, 8), '-', substr({digest}, 9, 4), '-5',"
        f" substr({digest}, 14, 3), '-', {variant}, substr({digest}, 18, 3), '-',"
        f" substr({digest}, 21, 12))"
    )
