"""Extract elements from HTML with regular expressions.

Tag and attribute names are case-insensitive, attributes may be in any order, and values may be single-quoted,
double-quoted or unquoted. Possessive quantifiers prevent backtracking and stack overflows on long pages.
Elements may be nested to any depth.
"""

import re
from collections.abc import Callable, Iterable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_REST_OF_TAG = rf"""(?:[^<>"']++|{_QUOTED})*+>"""
_TAG_NAME_END = r"(?=[\s/>])"
_HIDDEN = (
    rf"(?s)<(?:!--.*?(?:-->|\z)|(?i:(script|style){_TAG_NAME_END}.*?(?:</\1\s*>|\z)))"
)
_WHITESPACE = r"(?U:\s++)"
_CHAR_REFERENCE = r"\A&(?:#(\d+);?|#[xX](\p{XDigit}+);?|(\w+;?))"
# Only named entities for ASCII characters and whitespace can appear in a measurement value.
_NAMED_ENTITIES = {
    name: text for name, text in html5.items() if text.isascii() or text.isspace()
}


def strip_hidden_content(html: Column) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for elements."""
    return F.regexp_replace(html, _HIDDEN, "")


def element_by_id(html: Column, element_id: str) -> Column:
    """Return the inner HTML of the first element with this id, or an empty string if there is none.

    An unclosed element extends to the end of the page.
    """
    escaped_id = re.escape(element_id)
    attrs_pattern = _attribute_pattern(
        "id", rf"""(?:"{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>]))"""
    )
    pattern = rf"(?s)<(?=[a-zA-Z][\w-]*+{attrs_pattern}).*"

    def extract_inner_html(remaining_html: Column) -> Column:
        fragments = _split_at_tags(
            remaining_html, F.regexp_extract(remaining_html, r"\A<([\w-]+)", 1)
        )
        return _evaluate_once(
            fragments,
            lambda tags: _extract_content(
                tags,
                F.lit(0),
                F.coalesce(_find_closing_tag(tags, F.lit(0)), F.size(tags)),
            ),
        )

    return _evaluate_once(F.regexp_extract(html, pattern, 0), extract_inner_html)


def elements_by_tag(
    html: Column, tag: str, positions: Iterable[int], css_class: str | None = None
) -> Column:
    """Return the inner HTML of the tag and class matches at ``positions`` (zero-based, in document order).

    An entry is null if the element is missing or unclosed, since its value may then be truncated.
    """
    attrs_pattern = _REST_OF_TAG
    if css_class:
        escaped_class = re.escape(css_class)
        quoted = [
            rf"{quote}(?:[^{quote}]*?\s)?{escaped_class}(?:\s[^{quote}]*+)?{quote}"
            for quote in "\"'"
        ]
        attrs_pattern = _attribute_pattern(
            "class", rf"(?:{quoted[0]}|{quoted[1]}|{escaped_class}(?=[\s>]))"
        )
    pattern = rf"\A<(?i:{tag}){_TAG_NAME_END}{attrs_pattern}"

    def extract_matches(tags: Column) -> Column:
        match_indices = F.array_compact(
            F.transform(tags, lambda piece, index: F.when(piece.rlike(pattern), index))
        )
        selected_indices = _evaluate_once(
            match_indices,
            lambda indices: F.array(*[F.get(indices, pos) for pos in positions]),
        )
        return F.transform(
            selected_indices,
            lambda start: _extract_content(tags, start, _find_closing_tag(tags, start)),
        )

    return _evaluate_once(_split_at_tags(html, F.lit(tag)), extract_matches)


def text_of(content: Column) -> Column:
    """Strip tags from an element's content, decode character references and trim whitespace."""
    fragments = F.split(
        F.regexp_replace(content, rf"</?[a-zA-Z]{_REST_OF_TAG}", ""), "(?=&)"
    )
    return F.regexp_replace(
        F.array_join(F.transform(fragments, _decode_char_reference), ""),
        rf"\A{_WHITESPACE}|{_WHITESPACE}\z",
        "",
    )


def _attribute_pattern(name: str, value_pattern: str) -> str:
    """Build a regex for the rest of an opening tag whose ``name`` attribute matches ``value_pattern``."""
    assignment = rf"(?i:{name})\s*+=\s*+"
    other_attrs = rf"""(?:[^<>"'\s]++|{_QUOTED}|\s(?!{assignment}))*+"""
    return rf"{other_attrs}\s{assignment}{value_pattern}{_REST_OF_TAG}"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _split_at_tags(html: Column, tag: Column) -> Column:
    """Split HTML before every opening and closing tag with the given name."""
    return F.split(
        html, F.concat(F.lit("(?=</?(?i:"), tag, F.lit(f"){_TAG_NAME_END})"))
    )


def _find_closing_tag(tags: Column, start: Column) -> Column:
    """Find the index of the closing tag for the tag at ``start`` by tracking nesting depth; null if unclosed."""

    def update_depth(state: Column, piece: Column) -> Column:
        depth = state.depth + F.when(piece.startswith("</"), -1).otherwise(1)
        return F.when(state.depth == 0, state).otherwise(
            F.struct(depth.alias("depth"), (state.at + 1).alias("at"))
        )

    initial_state = F.struct(F.lit(1).alias("depth"), start.alias("at"))
    remaining_tags = F.slice(tags, start + 2, F.size(tags))
    closing_index = F.aggregate(
        remaining_tags,
        initial_state,
        update_depth,
        lambda acc: F.when(acc.depth == 0, acc.at),
    )
    return F.when(F.get(tags, start + 1).startswith("</"), start + 1).otherwise(
        closing_index
    )


def _extract_content(tags: Column, start: Column, end: Column) -> Column:
    return F.regexp_replace(
        F.array_join(F.slice(tags, start + 1, end - start), ""),
        rf"\A<{_REST_OF_TAG}",
        "",
    )


def _decode_char_reference(piece: Column) -> Column:
    """Decode the leading character reference in a string, if there is one."""
    decimal, hexadecimal, name = (
        F.regexp_extract(piece, _CHAR_REFERENCE, group) for group in (1, 2, 3)
    )
    hex_digits = F.when(decimal != "", F.hex(decimal.try_cast("int"))).otherwise(
        F.ltrim(hexadecimal, F.lit("0"))
    )
    is_valid_code_point = hex_digits.rlike(r"(?i)\A(?!d[89a-f]..\z)(?:.{1,5}|10....)\z")
    numeric_char = F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32")
    named_char = F.map_from_arrays(
        F.lit(list(_NAMED_ENTITIES)), F.lit(list(_NAMED_ENTITIES.values()))
    )[name]
    character = F.when(is_valid_code_point, numeric_char).otherwise(named_char)
    decoded = F.concat(character, F.regexp_replace(piece, _CHAR_REFERENCE, ""))
    return F.coalesce(F.when(piece.startswith("&"), decoded), piece)
