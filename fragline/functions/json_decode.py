"""Column expressions that decode stats messages without losing what was sent.

A message is parsed once, into the text of each of its members.  A text alone does not tell the
string ``"155"`` from the number ``155``.  So all numbers, ``true``, ``false``, ``null`` and bare
``NaN`` are first turned into strings that begin with a mark, which also keeps the parser from
spelling numbers anew.  Arrays and objects get the mark after the parse.  A member is thus either
the content of a string, or the mark and the JSON text of anything else.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fragline.functions.text import with_value

# Parser options: strict JSON apart from the non-numeric number tokens.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true",
                "allowUnquotedControlChars": "false", "allowNumericLeadingZeros": "false"}

# A private-use character, which no sender has a use for.
_MARK = "\ue000"
# The member that holds the hash of a message's text, in an object of its own.
_HASH = "text_hash"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# All up to the next literal.  A literal that JSON does not allow is left for the parser to reject.
_BEFORE_LITERAL = rf'\G((?:[ \t\r\n:,{{}}\[\]]++|{_STRING})*+)'
_LITERAL = (r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false|null|NaN|[+-]?+Infinity|[+-]INF)"
            r"(?![0-9A-Za-z_.+-]|\s*+:)")

KINDS = ("absent", "null", "number", "nan", "boolean", "array", "object",
         "numeric_text", "junk_text")


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def parse_envelope(text: Column) -> Column:
    """The members of the text as name -> marked text, in an array with the text's hash.

    NULL when they make no JSON array of objects.  The parser stops at the end of a value.  Only
    when the text is one complete value is its hash the second element.
    """
    marked = F.regexp_replace(text, _BEFORE_LITERAL + _LITERAL, f'$1"{_MARK}$2"')
    return F.from_json(F.concat(F.lit("["), marked, F.lit(f',{{"{_HASH}":"'), F.xxhash64(text).cast("string"), F.lit('"}]')),
                       "array<map<string,string>>", JSON_OPTIONS)


def is_json_object(value: Column, text: Column, envelope: Column) -> Column:
    """True when the bytes are UTF-8 text of one complete JSON object and nothing else."""
    return (F.coalesce((F.size(envelope) == 2) & F.get(envelope, 0).isNotNull()
                       & (F.get(envelope, 1)[_HASH] == F.xxhash64(text).cast("string")), F.lit(False))
            & F.is_valid_utf8(value.cast("string")))


def members(text: Column, envelope: Column) -> Column:
    """The members of the message as name -> marked text, NULL when it is no JSON object.

    Of members that repeat a name, the last one counts.
    """
    found = F.get(envelope, 0)
    # Few messages hold a bracket besides their own two.
    nested = (text.contains("[") | (F.locate("{", text, 2) > 0)) & F.exists(F.map_values(found), _may_be_nested)
    repeated = F.size(F.array_distinct(F.map_keys(found))) < F.size(found)
    return F.when(nested | repeated, with_value(_last_of_each(found), lambda m: _with_nested_marked(text, m))).otherwise(found)


def _last_of_each(found: Column) -> Column:
    """``found`` with the last entry only of a name that the parser found more than once."""
    def last(m: Column) -> Column:
        names = F.map_keys(m)
        return F.map_from_entries(F.filter(F.map_entries(m), lambda e, i: F.array_position(F.reverse(names), e["key"]) == F.size(names) - i))

    return with_value(found, last)


def _may_be_nested(member: Column) -> Column:
    return member.startswith("[") | member.startswith("{")


def _with_nested_marked(text: Column, found: Column) -> Column:
    """``found`` with the mark before arrays and objects, and no marks in them."""
    def marked(kinds: Column) -> Column:
        return F.transform_values(found, lambda name, v: F.when(
            _may_be_nested(v) & F.schema_of_variant(F.element_at(kinds, name)).rlike("^(ARRAY|OBJECT)"),
            F.concat(F.lit(_MARK), F.regexp_replace(v, f'"{_MARK}([^"]*)"', "$1"))).otherwise(v))

    return with_value(_last_of_each(F.from_json(text, "map<string,variant>", JSON_OPTIONS)), marked)


def is_string(member: Column) -> Column:
    """True for the content of a JSON string, NULL for an absent member."""
    return ~member.startswith(_MARK)


def kind(member: Column) -> Column:
    """JSON kind of a marked text: absent, null, string, boolean, array, object or number."""
    first = F.substring(member, 2, 1)
    return (F.when(member.isNull(), F.lit("absent"))
             .when(is_string(member), F.lit("string"))
             .when(first == "n", F.lit("null"))
             .when(first.isin("t", "f"), F.lit("boolean"))
             .when(first == "[", F.lit("array"))
             .when(first == "{", F.lit("object"))
             .otherwise(F.lit("number")))


def as_string(member: Column) -> Column:
    """The content of a JSON string, NULL for any other kind."""
    return F.when(is_string(member), member)


def as_double(member: Column) -> Column:
    """The value of a JSON number, NULL for any other kind.  A zero has no sign."""
    return F.when(~is_string(member), F.substring(member, 2, 1 << 30).try_cast("double") + F.lit(0.0))


def is_true(member: Column) -> Column:
    return member == f"{_MARK}true"


def texts(found: Column) -> Column:
    """Marked texts as sent: string content, number spelling, compact nested JSON; NULL for a JSON null."""
    return F.transform_values(found, lambda _, v: F.when(is_string(v), v).when(
        v != f"{_MARK}null", F.substring(v, 2, 1 << 30)))
