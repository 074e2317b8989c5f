"""Strictly typed access to JSON with an unknown schema, built on Spark's variant type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from waybill.functions.sql import literal

JSON_TYPES = ("string", "number", "boolean", "null", "array", "object")

# `from_json` options for parsing standard JSON with no length limit on strings or numbers.
UNLIMITED_LENGTH_OPTIONS = (
    f"map('maxStringLen', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}',"
    " 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Spark's JSON parser limits. The number length limit is configurable; the key length limit is not.
_MAX_NUMBER_BYTES, _MAX_NAME_BYTES = 1000, 50_000
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
# Matches a JSON string. The capture groups omit only the tail of an oversized object key.
_JSON_STRING_PATTERN = (
    rf'("{_JSON_CHAR_PATTERN}{{0,{_MAX_NAME_BYTES // 4}}}+)'
    rf'(?:{_JSON_CHAR_PATTERN}++(?="\s*:))?({_JSON_CHAR_PATTERN}*+"?)'
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key. By default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_with_sentinel(text: str) -> str:
    """Parse JSON text into the variant array `[value, sentinel]`, using its hash as the sentinel.

    Spark's parser stops after the first value and ignores trailing content. The sentinel ends up
    at index 1 only if exactly one value precedes it; see `is_single_json_value`.
    If the fast parser rejects text that may exceed its size limits, retry without those limits.
    """
    array_json = f"concat('[', try_validate_utf8({text}), ',', xxhash64({text}), ']')"
    object_json = truncate_long_keys(f"""concat('{{"sealed":', {array_json}, '}}')""")
    fallback_parse = (
        f"from_json({object_json}, 'sealed variant', {UNLIMITED_LENGTH_OPTIONS}).sealed"
    )
    may_be_too_large = f"octet_length({text}) > {_MAX_NUMBER_BYTES}"
    return f"coalesce(try_parse_json({array_json}), if({may_be_too_large}, {fallback_parse}, NULL))"


def truncate_long_keys(text: str) -> str:
    """Truncate object keys to 12,500 characters if the text could exceed the parser's key limit.

    This does not affect JSON validity and is used only for parsing; the original text is stored.
    """
    truncated = (
        f"regexp_replace({text}, {literal(_JSON_STRING_PATTERN)}, {literal('$1$2')})"
    )
    return f"if(octet_length({text}) > {_MAX_NAME_BYTES}, {truncated}, {text})"


def is_single_json_value(text: str, parsed: str) -> str:
    """Check that the text is exactly one UTF-8 JSON value, given its `parse_with_sentinel` result."""
    return f"(try_variant_get({parsed}, '$[1]', 'bigint') <=> xxhash64({text}))"


def to_exact_int(number: str) -> str:
    """Cast a double to a 32-bit integer, or null if it has a fractional part or overflows."""
    return f"if({number} = rint({number}), try_cast({number} AS int), NULL)"


def set_variant_fields(members: str, **values: str) -> str:
    """Build a variant object from a `map<string, variant>`, adding or overwriting the given fields."""
    field_names = ", ".join(map(literal, values))
    new_entries = ", ".join(
        f"{literal(name)}, {value}" for name, value in values.items()
    )
    unchanged_fields = (
        f"map_filter({members}, (member, held) -> member NOT IN ({field_names}))"
    )
    return f"to_variant_object(map_concat({unchanged_fields}, map({new_entries})))"


@dataclass(frozen=True)
class JsonValue:
    """A reference to a value in parsed JSON, given by the variant expression `root` and a JSON path.

    Unlike Spark's casts, the accessors never coerce types: `text` of the number 5 is null, not "5".
    """

    root: str
    path: str = "$"

    def member(self, name: str) -> JsonValue:
        """Return the object member with this exact name, which may contain dots or quotes."""
        if name.isascii() and name.isidentifier():
            return JsonValue(self.root, f"{self.path}.{name}")
        return JsonValue(f"try_element_at({self.members}, {literal(name)})")

    def element(self, index: int) -> JsonValue:
        """Return the array element at this zero-based index."""
        return JsonValue(self.root, f"{self.path}[{index}]")

    @property
    def variant(self) -> str:
        """The value as a variant: SQL null if missing, variant null if it is a JSON null."""
        return self.root if self.path == "$" else self.converted("variant")

    @property
    def is_present(self) -> str:
        return f"({self.variant} IS NOT NULL)"

    @property
    def text(self) -> str:
        """The value if it is a string, else null."""
        return f"if({self.is_a('string')}, {self.converted('string')}, NULL)"

    @property
    def number(self) -> str:
        """The value as a double if it is a number, else null."""
        return f"if({self.is_a('number')}, {self.converted('double')}, NULL)"

    @property
    def elements(self) -> str:
        """The elements as `array<variant>` if the value is an array, else null."""
        return self.converted("array<variant>")

    @property
    def members(self) -> str:
        """The members as `map<string, variant>` if the value is an object, else null."""
        return self.converted("map<string,variant>")

    @property
    def json_type(self) -> str:
        """The value's type name, one of `JSON_TYPES`."""
        when_clauses = " ".join(
            f"WHEN {self.is_a(name)} THEN '{name}'" for name in JSON_TYPES
        )
        return f"CASE {when_clauses} END"

    def is_a(self, json_type: str) -> str:
        """Check whether the value has the given type: one of `JSON_TYPES`, or `integer` (4 or 4.0)."""
        variant_type = f"schema_of_variant({self.variant})"
        predicates = {
            "string": f"{variant_type} = 'STRING'",
            "boolean": f"{variant_type} = 'BOOLEAN'",
            "null": f"is_variant_null({self.variant})",
            "number": f"substring_index({variant_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')",
            "integer": f"{variant_type} = 'BIGINT' OR {variant_type} LIKE 'DECIMAL(%,0)'"
            f" OR ({variant_type} = 'DOUBLE' AND {self.converted('double')} % 1 = 0)",
            "array": f"{self.converted('array<struct<>>')} IS NOT NULL",
            "object": f"{self.converted('struct<>')} IS NOT NULL",
        }
        return f"({predicates[json_type]})"

    def converted(self, sql_type: str) -> str:
        """Cast the value to `sql_type` with Spark's lenient coercion, returning null on failure."""
        return f"try_variant_get({self.root}, '{self.path}', '{sql_type}')"
