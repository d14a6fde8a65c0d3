"""Accessors for JSON with an unknown schema, built on Spark's variant type.

A variant distinguishes a missing key from a null and a number from a string, which a fixed
`from_json` schema cannot. Expressions here and in dependent modules are Spark SQL strings: they
can have hundreds of nodes, and building a `Column` costs several JVM calls per node.
"""

from dataclasses import dataclass

# Spark's limits on JSON string length (in characters) and variant size (in bytes).
MAX_STRING_LENGTH = 20_000_000
MAX_VARIANT_BYTES = 128 * 1024 * 1024

_OMITTED_PLACEHOLDER = "[overlong string omitted]"
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into a variant, e.g. `JsonValue("resource")["address"][0]["city"].text`."""

    variant: str
    path: str = "$"

    def __getitem__(self, key: str | int) -> "JsonValue":
        suffix = f"[{key}]" if isinstance(key, int) else f".{key}"
        return JsonValue(self.variant, self.path + suffix)

    def read_as(self, sql_type: str) -> str:
        """Cast the value to `sql_type`, with null for any part that cannot be cast."""
        return f"try_variant_get({self.variant}, '{self.path}', '{sql_type}')"

    @property
    def text(self) -> str:
        """A string's content or any other value's JSON; null when absent or JSON null."""
        return self.read_as("string")

    @property
    def string(self) -> str:
        """A string's content; null for any other JSON type."""
        return f"if({self.is_string}, {self.text}, NULL)"

    @property
    def json(self) -> str:
        """The value serialized as JSON, with strings quoted; null when absent or JSON null."""
        return f"nullif(to_json({self.read_as('variant')}), 'null')"

    @property
    def elements(self) -> str:
        """An array's elements as variants; null for any other JSON type."""
        return self.read_as("array<variant>")

    @property
    def outline(self) -> str:
        """The array with objects mapped to empty structs and all other elements to null."""
        return self.read_as("array<struct<>>")

    @property
    def is_absent(self) -> str:
        """Whether the key is missing. A key set to JSON null counts as present."""
        return f"isnull({self.read_as('variant')})"

    @property
    def is_object(self) -> str:
        return f"isnotnull({self.read_as('struct<>')})"

    @property
    def is_array(self) -> str:
        return f"isnotnull({self.outline})"

    @property
    def is_string(self) -> str:
        # String is the only JSON type that casts to binary.
        return f"isnotnull({self.read_as('binary')})"

    @property
    def type_name(self) -> str:
        """The name of the value's JSON type. Assumes the value is present."""
        return f"""CASE
            WHEN {self.is_object} THEN 'object'
            WHEN {self.is_string} THEN 'string'
            WHEN {self.is_array} THEN 'array'
            WHEN {self.text} IS NULL THEN 'null'
            WHEN {self.text} IN ('true', 'false') THEN 'boolean'
            ELSE 'number' END"""


@dataclass(frozen=True)
class JsonDocument:
    """Strict parsing of the text column `source` into the variant column `parsed`.

    Spark stops after the first JSON value and ignores trailing content. To detect this, the text is
    parsed as `[text, hash of text]`: the hash is the second element only if the text was exactly
    one value. To spoof the check, an input would have to contain its own hash.
    """

    source: str
    parsed: str = "parsed"

    def _sealed(self, text: str) -> str:
        return f"try_parse_json(concat('[', {text}, ',', string(xxhash64({self.source})), ']'))"

    def _without_strings_over(self, max_length: int) -> str:
        """Replace strings over `max_length` with a placeholder. Malformed strings are left in."""
        prefix_pattern = rf'(?:[^"]++|"{_STRING_CHAR_PATTERN}{{0,{max_length}}}+")*+'
        oversized_pattern = rf'\G({prefix_pattern})"{_STRING_CHAR_PATTERN}*+"'
        return f"""regexp_replace({self.source}, r'{oversized_pattern}', '$1"{_OMITTED_PLACEHOLDER}"')"""

    @property
    def parse(self) -> str:
        """The select expression that defines the `parsed` column."""
        return f"{self._sealed(self.source)} AS {self.parsed}"

    @property
    def parse_around_attachments(self) -> str:
        """Like `parse`, but retries without the longest strings if Spark's limits are exceeded."""
        limits = (MAX_STRING_LENGTH // 2, 50_000)
        fallbacks = ", ".join(
            self._sealed(self._without_strings_over(n)) for n in limits
        )
        retry = f"if(octet_length({self.source}) > {MAX_STRING_LENGTH}, coalesce({fallbacks}), NULL)"
        return f"coalesce({self._sealed(self.source)}, {retry}) AS {self.parsed}"

    def lost_a_string(self, value: JsonValue) -> str:
        """Check whether `parse_around_attachments` omitted a string within `value`."""
        is_large = f"octet_length({self.source}) > {MAX_STRING_LENGTH}"
        return (
            f"""({is_large} AND contains({value.json}, '"{_OMITTED_PLACEHOLDER}"'))"""
        )

    @property
    def root(self) -> JsonValue:
        return JsonValue(self.parsed)[0]

    @property
    def is_one_object(self) -> str:
        checksum = JsonValue(self.parsed)[1].read_as("bigint")
        return f"({checksum} <=> xxhash64({self.source}) AND {self.root.is_object})"


def with_pushdown_barrier(expression: str, alias: str) -> str:
    """Build a select expression that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    re-parse the JSON for every reference. It does not push filters below a generator.
    """
    return f"explode(array({expression})) AS {alias}"
