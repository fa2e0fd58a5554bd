"""PII candidate patterns and the weak labelers that vote on their matches.

Expressions here can reference a candidate's ``value``, its ``digits``, the text just ``before`` and
``after`` it, and the index of the ``pattern`` that matched it.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when


class PiiPattern(NamedTuple):
    """A regex for one ``kind`` of PII. If ``certain``, ``valid`` matches are always accepted."""

    kind: str
    regex: str
    valid: str = "NULL"
    certain: bool = False


_LUHN_CHECK_SQL = """aggregate(transform(split(reverse(digits), ''), (d, i) -> int(d) * (1 + i % 2)),
    0, (total, x) -> total + if(x > 9, x - 9, x)) % 10 = 0"""
_MOD_97_CHECK_SQL = """aggregate(split(replace(substr(value, 5), ' ') || left(value, 4), ''),
    0, (rest, c) -> (rest * if(c < 'A', 10, 100) + int(conv(c, 36, 10))) % 97) = 1"""

# Possessive quantifiers and look-behinds keep matching linear and stack-safe on long inputs.
PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        certain=True,
    ),
    PiiPattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"forall(split(value, r'\.'), part -> coalesce(try_cast(part AS int), 256) <= 255)",
        certain=True,
    ),
    PiiPattern(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        f"if(len(digits) > 19, false, {_LUHN_CHECK_SQL})",
        certain=True,
    ),
    PiiPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "len(digits) BETWEEN 8 AND 15",
        certain=True,
    ),
    PiiPattern(
        "email",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    PiiPattern(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{1,4}+::?){2,7}\p{XDigit}{1,4}+(?![\w:])",
        "regexp_count(value, '::') = if(regexp_count(value, ':+') = 7, 0, 1)",
    ),
    PiiPattern(
        "card",
        r"(?<![0-9])[0-9]{4}"
        r"(?:[0-9]{9,15}|[ -][0-9]{6}[ -][0-9]{4,5}|(?:[ -][0-9]{4}){3})(?![0-9])",
        _LUHN_CHECK_SQL,
    ),
    PiiPattern(
        "phone",
        r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        "digits RLIKE '^([2-9][0-9]{9}|0[0-9]{9,10})$'",
    ),
    PiiPattern(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        "value NOT RLIKE '^(000|666|9)|-00-|-0000'",
    ),
    PiiPattern(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _MOD_97_CHECK_SQL,
    ),
    PiiPattern("name", r"\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})"),
    PiiPattern("address", r"(?<![0-9.,-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}"),
    PiiPattern(
        "birth_date",
        r"(?<![0-9./-])"
        r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
    ),
)
KINDS = tuple(dict.fromkeys(pattern.kind for pattern in PATTERNS))


def _regex_any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


_GIVEN_NAMES = """Ahmed Alice Ana Anna Carlos Charles Daniel David Elena Elizabeth Emma Fatima Hans
    James Jean Jennifer John José Juan Julia Laura Linda Lukas Maria Marie Mary Michael Mohammed
    Olga Olivia Patricia Paul Peter Pierre Priya Robert Sarah Sofia Susan Thomas Wei William Yuki"""

# Gazetteers that indicate PII: mail domains, card issuers, countries, names and street types.
_KNOWN_VALUE_PATTERNS = {
    "email": rf"\W{_regex_any_of('com org net edu gov io de fr es uk')}$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "iban": f"^{_regex_any_of('AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE')}",
    "name": f"^{_regex_any_of(_GIVEN_NAMES)} ",
    "address": rf" {_regex_any_of('Avenue Ave Boulevard Court Drive Lane Road Rd Square Street St Way')}\b",
}
# Gazetteers that indicate non-PII: role mailboxes, documentation values, places and institutions.
_NON_PERSONAL_PATTERNS = {
    "email": rf"^{_regex_any_of('admin info no-?reply postmaster sales support webmaster')}\b",
    "ip": r"(?i)^(?:127\.|0\.0\.0\.0|2001:db8:|fe80:)",
    "card": r"^4?([0-9])(?:[ -]?\1)++$",
    "national_id": r"^123-45-6789$",
    "name": rf"\b{_regex_any_of('The New United City Street Road Avenue University Company License')}\b",
}
# Cue words that precede each kind of PII, and cue words that precede non-personal numbers.
_POSITIVE_CUES = {
    "email": "e-?mail mail contact write",
    "ip": "ip address client login",
    "card": "card visa mastercard amex karte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono",
    "national_id": "ssn security taxpayer",
    "iban": "iban account bank konto compte cuenta",
    "name": "mr mrs ms dr prof dear name named signed herr frau monsieur madame señor señora",
    "address": "address lives living resides deliver",
    "birth_date": "born birth birthday dob geboren née? nacid[oa]",
}
_NEGATIVE_CUES = "version release build order invoice isbn serial part model tracking"

# Prior probabilities of each labeler's votes (negative, abstain, positive), first for non-PII
# spans and then for PII spans.
_VALIDATOR_RATES = ((0.5, 0.45, 0.05), (0.01, 0.45, 0.54))
_POSITIVE_LABELER_RATES = ((0.001, 0.969, 0.03), (0.001, 0.499, 0.5))
_NEGATIVE_LABELER_RATES = ((0.1, 0.899, 0.001), (0.0002, 0.9988, 0.001))
PRIOR_VOTE_RATES = {
    "well_formed": _VALIDATOR_RATES,
    "listed": _POSITIVE_LABELER_RATES,
    "impersonal": _NEGATIVE_LABELER_RATES,
    "cued": _POSITIVE_LABELER_RATES,
    "counter_cued": _NEGATIVE_LABELER_RATES,
    "inside_a_word": _NEGATIVE_LABELER_RATES,
}


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote expression: 1 for PII, -1 for non-PII, 0 to abstain."""

    def build_cue_regex(words: str) -> str:
        return rf"(?iu)(?<!\p{{L}}){_regex_any_of(words)}(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"

    def match_by_kind(column: str, regexes: Mapping[str, str]) -> Column:
        return _case_by_pattern(
            lambda p: col(column).rlike(regexes.get(p.kind, "(?!)"))
        )

    votes = {
        "well_formed": _case_by_pattern(lambda p: expr(p.valid)).cast("int") * 2 - 1,
        "listed": when(match_by_kind("value", _KNOWN_VALUE_PATTERNS), 1),
        "impersonal": when(match_by_kind("value", _NON_PERSONAL_PATTERNS), -1),
        "cued": when(
            match_by_kind(
                "before",
                {kind: build_cue_regex(cues) for kind, cues in _POSITIVE_CUES.items()},
            ),
            1,
        ),
        "counter_cued": when(col("before").rlike(build_cue_regex(_NEGATIVE_CUES)), -1),
        "inside_a_word": when(
            col("before").rlike(r"[\p{L}_]\z") | col("after").rlike(r"^[\p{L}_]"), -1
        ),
    }
    return {name: coalesce(votes[name], lit(0)) for name in PRIOR_VOTE_RATES}


def _case_by_pattern(build_expr: Callable[[PiiPattern], Column]) -> Column:
    cases = [
        when(col("pattern") == index, build_expr(p)) for index, p in enumerate(PATTERNS)
    ]
    return coalesce(*cases)
