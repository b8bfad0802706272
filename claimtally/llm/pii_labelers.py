"""PII entity types: candidate regexes and the labeling functions that vote on their matches.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds keep matching linear and avoid stack
overflows on texts that consist of one very long number or word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    right,
    split,
    transform,
    when,
)

from claimtally.llm.spans import Match

LABELERS = ("validity", "layout", "gazetteer", "context", "boundary")
_CONTEXT_CHARS = 40
_NEVER = "(?!)"

# Gazetteers: common given names, surnames, street types, top-level domains and role-based mailboxes.
_GIVEN_NAMES = """
    Ahmed Alice Andreas Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma
    Fatima Francisco Hans Isabel James Javier Jean Jennifer John Jose Joseph Juan Julia Karen Klaus Laura Linda
    Lucia Manuel Maria Marie Mark Mary Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter Pierre
    Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Wei William
"""
_SURNAMES = """
    Anderson Becker Bernard Brown Chen Davis Dubois Durand Fernandez Fischer Garcia Gonzalez Johnson Jones Khan Kim
    Kumar Lee Lopez Martin Martinez Meyer Miller Moreau Müller Nguyen Patel Perez Rodriguez Sanchez Schmidt
    Schneider Singh Smith Taylor Wagner Wang Weber Williams Wilson
"""
_STREET_TYPES = "Avenue Ave Boulevard Blvd Close Court Drive Lane Place Road Rd Square Street St Terrace Way"
_DOMAINS = (
    "com org net edu gov info io at au br ca ch cn de es eu fr in it jp mx nl uk us"
)
_ROLE_MAILBOXES = "abuse admin contact git hello info no-reply noreply office postmaster sales support webmaster"
# Words that precede a name without being part of it, and keywords that precede a non-PII number.
_SALUTATIONS = "Ask Call Contact Dear Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Prof Señor Señora Thanks"
_NON_PII_CUES = (
    "build invoice isbn model order part release section serial sku tracking version"
)


def _build_word_pattern(words: str) -> str:
    return rf"\b(?:{'|'.join(words.split())})\b"


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _passes_luhn(text: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    total = aggregate(
        transform(split(reverse(_extract_digits(text)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(text)).between(12, 19), total % 10 == 0
    ).otherwise(False)


def _has_valid_octets(text: Column) -> Column:
    return forall(split(text, r"\."), lambda octet: octet.cast("double") <= 255)


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


@dataclass(frozen=True)
class EntityType:
    """A PII entity type, defined by a candidate ``pattern`` and the rules used to label its matches.

    ``layout`` and ``gazetteer`` are (positive, negative) regex pairs applied to the candidate. ``context`` lists
    keywords expected before it. If ``conclusive`` is set, a ``valid`` candidate is reported regardless of the votes.
    """

    name: str
    pattern: str
    context: str
    valid: Callable[[Column], Column] | None = None
    layout: tuple[str, str] = (_NEVER, _NEVER)
    gazetteer: tuple[str, str] = (_NEVER, _NEVER)
    conclusive: bool = False
    hint: str | None = None

    def votes(self, match: Match) -> list[Column]:
        """Return one vote column per entry of ``LABELERS``."""
        prefix = lower(right(match.before, lit(_CONTEXT_CHARS)))
        adjacent_chars = concat(right(match.before, lit(1)), left(match.after, lit(1)))
        return [
            when(self.valid(match.text), 1).otherwise(-1) if self.valid else lit(0),
            _vote(*map(match.text.rlike, self.layout)),
            _vote(*map(match.text.rlike, self.gazetteer)),
            _vote(
                prefix.rlike(_build_word_pattern(self.context)),
                prefix.rlike(_build_word_pattern(_NON_PII_CUES) + r"\W+(\w+\W+)?$"),
            ),
            when(adjacent_chars.rlike(r"[\p{L}\p{N}]"), -1).otherwise(0),
        ]


# Additional classifier features, used alongside the votes.
CUES: dict[str, Callable[[Match], Column]] = {
    "follows_colon": lambda match: right(match.before, lit(3)).rlike(r"[:=]\s*$"),
    "ends_clause": lambda match: left(match.after, lit(1)).isin(
        "", "\n", ".", ",", ";"
    ),
    "is_grouped": lambda match: match.text.rlike("[ -]"),
    "is_long": lambda match: length(match.text) >= 14,
}

ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        context="cc contact email from mail mailto reach write",
        valid=isnotnull,
        layout=(r"^[A-Za-z]++[._][A-Za-z0-9]++@", r"\.[0-9]++$"),
        gazetteer=(
            rf"(?i)\.{_build_word_pattern(_DOMAINS)}$",
            rf"(?i)^{_build_word_pattern(_ROLE_MAILBOXES)}@",
        ),
        conclusive=True,
        hint="@",
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        context="address client from host ip login",
        valid=_has_valid_octets,
        layout=(r"[0-9]{3}", r"^([0-9]\.){3}[0-9]$"),
        # Negative: loopback and private ranges, which do not identify a person.
        gazetteer=(_NEVER, r"^(0|10|127|169\.254|192\.168)\."),
        conclusive=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        context="amex card carte credit debit karte mastercard paid payment tarjeta visa",
        valid=_passes_luhn,
        layout=(r"^[0-9]{4}([ -][0-9]{4,6}){2,3}$", r"^(.)\1{11}|.{24}"),
        # Positive: prefixes of the major card networks. Negative: prefixes not used by bank cards.
        gazetteer=(r"^(2[2-7]|3[47]|4|5[1-5]|6011|65)", r"^[01789]"),
        conclusive=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        context="call cell fax mobile phone tel telefon teléfono téléphone",
        valid=lambda text: length(_extract_digits(text)).between(9, 15),
        layout=(r"^\+[0-9]{1,3}[ -]", r"^\+[0-9]++\.[0-9]++$"),
        # Positive: calling codes of large countries.
        gazetteer=(r"^\+(1|33|34|39|44|49|52|55|61|81|86|91)", r"^\+0"),
        conclusive=True,
        hint="+",
    ),
    EntityType(
        "local_phone",
        r"[(0-9](?<![(0-9+].)(?<![0-9][ .-].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        context="call cell fax mobile phone tel telefon teléfono téléphone",
        valid=lambda text: _extract_digits(text).rlike("^([2-9]..[2-9].{6}|0.{9,10})$"),
        layout=(r"^(\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-", _NEVER),
        # Negative: toll-free area codes, which belong to businesses.
        gazetteer=(_NEVER, r"^\(?8(00|33|44|55|66|77|88)"),
    ),
    EntityType(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        context="security social ssn taxpayer",
        valid=lambda text: ~text.rlike("^(000|666|9)|-00-|-0000"),
        hint="-",
    ),
    EntityType(
        "address",
        r"[0-9](?<![0-9].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}+",
        context="address at deliver lives resides ship",
        gazetteer=(_build_word_pattern(_STREET_TYPES), _NEVER),
    ),
    EntityType(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!{_build_word_pattern(_SALUTATIONS)})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}+",
        context=f"{_SALUTATIONS.lower()} author name patient regards signed sincerely",
        layout=(rf"^{_build_word_pattern(_GIVEN_NAMES)}", r"^(\S++) \1"),
        gazetteer=(
            rf"{_build_word_pattern(_SURNAMES)}$",
            rf"{_build_word_pattern(_STREET_TYPES)}$",
        ),
    ),
)
