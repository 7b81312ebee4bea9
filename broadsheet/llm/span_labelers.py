"""Candidate PII spans and the weak supervision labeling functions that vote on them.

Base spans are email addresses, IPv4 addresses, card numbers and international phone numbers that
pass format validation. Looser patterns generate further candidates, which may be false positives.
A vote is 1 (PII), -1 (not PII) or 0 (abstain). A gazetteer that does not cover a span abstains.
"""

import re
import string
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LABELERS = ("regex", "gazetteer", "context")
CONTEXT_CHARS = 40
CONTEXT_WORDS = 3
MAX_NAME_WORDS = 5
SHAPE_CHARS = 12

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    alice andrew anna anthony barbara betty charles christopher daniel david elizabeth emily emma george
    helen james jane jennifer jessica john joseph karen laura linda lisa margaret mary matthew michael
    nancy olivia patricia paul peter richard robert sarah steven susan thomas william
    andreas birgit claudia hans heike jürgen katrin klaus lukas monika petra sabine stefan ursula wolfgang
    alain camille catherine claire françois isabelle jacques jean julie marie michel nathalie nicolas
    philippe pierre sophie
    ana antonio carlos carmen francisco javier jorge josé juan lucía luis manuel maría maria miguel pablo
    """.split())
# Well-known email providers and access key prefixes.
MAIL_PROVIDERS = (
    "gmail.",
    "googlemail.",
    "gmx.",
    "hotmail.",
    "icloud.",
    "outlook.",
    "proton.",
    "yahoo.",
)
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
STREET_WORDS = frozenset(
    "avenue ave boulevard blvd court drive lane place road rd square st street way".split()
)
# Capitalised words that indicate a title, place or organisation rather than a person's name.
NAME_STOPWORDS = STREET_WORDS | frozenset("""
    a an and the this that all der die das le la les el los
    agreement college commons company copyright foundation inc institute licence license licensed ltd
    policy public rights software terms university version
    """.split())
# Placeholder values that examples use instead of real secrets.
PLACEHOLDERS = frozenset(
    "changeme default example hidden optional password redacted required secret string".split()
)
# Context words indicating that the following number or code is usually not PII.
NON_PERSONAL_CUES = frozenset(
    "build checksum commit hash invoice isbn md5 order serial sha sha1 sha256 sku version".split()
)

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
CAPITALISED_WORD_PATTERN = "[A-ZÀ-Þ][a-zß-ÿ]+"


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _is_card_number(span: str) -> bool:
    digits = _extract_digits(span)
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


def _is_ipv4_address(span: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_iban(span: str) -> bool:
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_positive_labeler(predicate: Callable[[str], object]) -> Callable[[str], int]:
    return lambda span: int(bool(predicate(span)))


def _make_binary_labeler(predicate: Callable[[str], object]) -> Callable[[str], int]:
    return lambda span: 1 if predicate(span) else -1


def _abstain(span: str) -> int:
    return 0


def _label_secret_by_shape(span: str) -> int:
    if re.fullmatch(
        "A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk[-_][A-Za-z0-9_-]{20,}", span
    ):
        return 1
    return -int(span.startswith(("/", "http")))


def _is_not_placeholder(span: str) -> bool:
    return (
        len(set(span)) > 2
        and not span.startswith(("${", "<", "{", "%("))
        and span.lower() not in PLACEHOLDERS
    )


def _label_name_by_gazetteer(span: str) -> int:
    words = re.split("[ -]", span.lower())
    return -1 if not NAME_STOPWORDS.isdisjoint(words) else int(words[0] in GIVEN_NAMES)


class EntityType(NamedTuple):
    """The candidate pattern and labeling functions for one entity type.

    The span is the first matching group of ``pattern``, or else the whole match. ``hint`` is a prefilter
    regex that defaults to ``pattern``: texts that do not match it are skipped. It must not use lookarounds.
    """

    name: str
    pattern: str
    regex: Callable[[str], int]
    gazetteer: Callable[[str], int]
    cues: str
    hint: str | None = None
    admits: Callable[[str], bool] = bool


MAIL_CUES = "contact correo courriel email kontakt mail write"
PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
NAME_CUES = "dear dr frau herr madame miss monsieur mr mrs ms name patient prof señor señora signed"

BASE_ENTITY_TYPES = (
    EntityType(
        "email",
        r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        _make_positive_labeler(bool),
        _make_positive_labeler(
            lambda span: span.partition("@")[2].lower().startswith(MAIL_PROVIDERS)
        ),
        MAIL_CUES,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        _make_positive_labeler(bool),
        lambda span: -int(span.startswith(("0.", "127.", "255."))),
        "address client host ip login",
        hint=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        admits=_is_ipv4_address,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_positive_labeler(bool),
        _make_binary_labeler(lambda span: span[0] in "23456"),
        "amex card carte karte mastercard tarjeta visa",
        hint=r"[0-9](?:[ -]?[0-9]){12}",
        admits=_is_card_number,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_positive_labeler(bool),
        _abstain,
        PHONE_CUES,
        admits=lambda span: 9 <= len(_extract_digits(span)) <= 15,
    ),
)
LOOSE_ENTITY_TYPES = (
    EntityType(
        "masked_email",
        r"\b[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]+(?:(?: ?[\[(]dot[\])] ?|\.)[A-Za-z0-9-]+)+",
        _make_positive_labeler(bool),
        _abstain,
        MAIL_CUES,
        hint=r"[\[(]at[\])]",
    ),
    EntityType(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _make_binary_labeler(_is_iban),
        _abstain,
        "account bank compte cuenta iban konto",
    ),
    EntityType(
        "national_id",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _make_binary_labeler(
            re.compile("(?!000|666|9)...-(?!00)..-(?!0000)....").fullmatch
        ),
        _abstain,
        "security social ssn tax",
    ),
    EntityType(
        "local_phone",
        r"(?:\([0-9]{2,5}\) ?|\b[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,5}\b",
        _make_positive_labeler(
            re.compile(r"(?:\([2-9]..\) ?|[2-9]..[.-])[2-9]..[.-]....").fullmatch
        ),
        _abstain,
        PHONE_CUES,
    ),
    EntityType(
        "secret",
        r"""(?:=|: )["' ]{0,3}([^\s"'=,;]{6,})|\b([A-Za-z_-]{0,40}[0-9][A-Za-z0-9_-]{7,}|[A-Z][A-Z0-9]{19})\b""",
        _label_secret_by_shape,
        _make_positive_labeler(lambda span: span.startswith(KEY_PREFIXES)),
        "apikey bearer contraseña key passe passwd password passwort pwd secret token",
        hint="=|: |[0-9][A-Za-z0-9_-]{7}|A[KS]IA[A-Z0-9]{16}",
        admits=_is_not_placeholder,
    ),
    EntityType(
        "street_address",
        rf"\b[0-9]{{1,5}}(?: {CAPITALISED_WORD_PATTERN}){{2,4}}",
        _abstain,
        _make_binary_labeler(
            lambda span: span.rpartition(" ")[2].lower() in STREET_WORDS
        ),
        "address deliver lives living resides ship",
    ),
    EntityType(
        "name",
        f"{CAPITALISED_WORD_PATTERN}(?:[ -]{CAPITALISED_WORD_PATTERN})++",
        lambda span: -int(
            len(set(span.split())) < len(span.split())
            or span.count(" ") >= MAX_NAME_WORDS
        ),
        _label_name_by_gazetteer,
        NAME_CUES,
        hint=f"{CAPITALISED_WORD_PATTERN}[ -]{CAPITALISED_WORD_PATTERN}",
    ),
)
ENTITY_TYPES = BASE_ENTITY_TYPES + LOOSE_ENTITY_TYPES

# The span's own words are excluded from the features so that a classifier cannot memorise the gazetteers.
# So is the preceding character on its own, or everything after "=" would look like a secret.
FEATURES = (
    "shape",
    "sized_shape",
    "word_before",
    "word_and_sign_before",
    "second_before",
    "word_after",
)


class Candidate(NamedTuple):
    """A span in code points (end exclusive) with its entity type index, labeler votes and hashed ``FEATURES``."""

    kind: int
    start: int
    end: int
    votes: tuple[int, ...]
    features: tuple[int, ...]


def _find_name_offset(phrase: str) -> int:
    """Return the offset of the name in a capitalised phrase: after any titles, or at a known given name."""
    words = phrase.lower().split(" ")[:-1]
    title_ends = [i + 1 for i, word in enumerate(words) if word in NAME_CUES.split()]
    given_name_indices = [
        i for i, word in enumerate(words) if word.partition("-")[0] in GIVEN_NAMES
    ]
    return sum(
        len(word) + 1
        for word in words[: (title_ends[-1:] or given_name_indices or [0])[0]]
    )


def _find_spans(entity_type: EntityType, text: str) -> Iterator[tuple[int, int]]:
    min_start = 0
    for match in re.finditer(entity_type.pattern, text, re.ASCII):
        start, end = match.span(match.lastindex or 0)
        if entity_type.name == "email":
            # Scanning backwards from the @ is linear; matching a local part at every position is quadratic.
            start = min_start + len(
                text[min_start:start].rstrip(EMAIL_LOCAL_PART_CHARS)
            )
            if start == match.start():
                min_start = start + 1
                continue
            min_start = end
        elif entity_type.name == "name":
            start += _find_name_offset(match[0])
        if entity_type.admits(text[start:end]):
            yield start, end


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _word_shape(span: str) -> str:
    """Return the span's character classes with consecutive repeats collapsed, e.g. ``Xx Xx`` for most names."""
    classes = (
        (
            "X"
            if char.isupper()
            else "x" if char.isalpha() else "9" if char.isdigit() else char
        )
        for char in span
    )
    return "".join(
        char_class for char_class, _ in islice(groupby(classes), SHAPE_CHARS)
    )


def _build_candidate(type_id: int, text: str, start: int, end: int) -> Candidate:
    entity = ENTITY_TYPES[type_id]
    span = text[start:end]
    before = text[max(start - CONTEXT_CHARS, 0) : start]
    left = ["", "", *_words(before)[-CONTEXT_WORDS:]]
    after = text[end : end + CONTEXT_CHARS]
    context_vote = (not set(left).isdisjoint(entity.cues.split())) - (
        not NON_PERSONAL_CUES.isdisjoint(left)
    )
    shape = _word_shape(span)
    char = before.rstrip("\"' ")[-1:]
    values = (
        shape,
        (shape, len(span).bit_length()),
        left[-1],
        left[-1] + char,
        left[-2],
        _words(after)[:1] or shape,
    )
    features = (
        zlib.crc32(f"{type_id} {name} {value}".encode())
        for name, value in zip(FEATURES, values)
    )
    return Candidate(
        type_id,
        start,
        end,
        (entity.regex(span), entity.gazetteer(span), context_vote),
        tuple(features),
    )


def candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return each text's candidates, ordered by entity type and start. Drop loose spans that overlap a base span."""
    hint_masks = [
        pc.match_substring_regex(texts, t.hint or t.pattern).to_numpy(False)
        for t in ENTITY_TYPES
    ]
    candidates_by_text: list[list[Candidate]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.any(hint_masks, axis=0)):
        text = texts[row].as_py()
        base_span_mask = bytearray(len(text))
        for type_id, entity_type in enumerate(ENTITY_TYPES):
            for start, end in (
                _find_spans(entity_type, text) if hint_masks[type_id][row] else ()
            ):
                if type_id < len(BASE_ENTITY_TYPES):
                    base_span_mask[start:end] = b"\1" * (end - start)
                elif any(base_span_mask[start:end]):
                    continue
                candidates_by_text[row].append(
                    _build_candidate(type_id, text, start, end)
                )
    return candidates_by_text
