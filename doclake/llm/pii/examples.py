"""Generate synthetic training examples for a corpus without PII labels.

Corpus excerpts provide in-domain background text. Synthetic names, numbers and secrets are injected
into them, once with a cue and often again without one, which provides the training signal for the
skip edges. Non-PII capitalized words and numbers are injected the same way as negative examples.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Sequence

from doclake.llm.pii.patterns import Span

# Cue templates that introduce each kind of value, in English, German, French and Spanish.
_CUES = {
    "name": (
        "Mr. {}|Mr {}|Mrs. {}|Ms. {}|Mx. {}|Dr. {}|Dr {}|Prof. {}|Dear {},|my name is {}|"
        "My name is {}|Name: {}|Author: {}|Patient: {}|signed by {}|written by {}|contact {}|"
        "Regards,\n{}|Sincerely,\n{}|{} <someone@example.org>|Herr {}|Frau {}|ich heiße {}|"
        "Monsieur {}|Madame {}|je m'appelle {}|Señor {}|Señora {}|me llamo {}"
    ),
    "phone": (
        "call {}|call me at {}|phone {}|Phone: {}|Tel. {}|Tel: {}|Mobile: {}|Fax: {}|Telefon: {}|"
        "téléphone : {}|teléfono: {}"
    ),
    "number": (
        "SSN {}|SSN: {}|passport {}|passport number {}|account {}|account number {}|IBAN {}|"
        "IBAN: {}|card {}|card number {}|Kontonummer {}|compte {}|cuenta {}|DNI {}"
    ),
    "secret": (
        'password: {}|password = "{}"|password is {}|token = "{}"|token: {}|token={}|secret: {}|'
        'secret = "{}"|api_key = "{}"|api_key={}|key = {}|Bearer {}|Passwort: {}|contraseña: {}'
    ),
    "harmless": '{}|{}|in {}|the {}|see {}|page {}|version {}|order {}|commit {}|({})|"{}"|{}:',
}

# Cues that also occur in regular prose or code. Weak cues do not mark an uncased word as PII.
_WEAK_CUES = ("contact {}", "key = {}", "Bearer {}", "{} <someone@example.org>")
_COMMON_CUES = "|".join(
    [
        *_WEAK_CUES,
        _CUES["phone"],
        _CUES["number"],
        "signed by {}|written by {}|password is {}",
    ]
    + ["name {}|author {}|patient {}|dear {}|password {}|token {}|secret {}|key {}"]
).split("|")

_SYLLABLES = (
    "al an ar be bo ca da del do el en fa gar ha in jo ka ki la li lo ma mi mo na ni no or pe ra ri"
    " ro sa si son ta ter to va vi wen ya zu"
).split()

# Format placeholders: # is a digit, A an uppercase letter, x a hex digit and * any alphanumeric.
_VALUE_FORMATS = {
    "phone": (
        "(###) ###-####|###-###-####|###.###.####|###-####|0## #######|0# ## ## ## ##|"
        "### ### ###|+1 (###) ###-####|+## ## #### ####"
    ),
    "number": "###-##-####|#########|##########|A########|########A|AA####################",
    "secret": "|".join(
        ["x" * 32, "x" * 40, "x" * 64, "*" * 8 + "#", "*" * 14 + "#", "*" * 36]
    ),
    "harmless": (
        "#|##|###|19##|20##|####|#####|######|########|#.#|#.##.#|##.##|#,###|#,###,###|##:##|"
        "20##-0#-1#|##/##/20##|19##-19##|###-###|A#|AA##|##th|AAA|AAAA|xxxxxx#|1##.2#.1##.#"
    ),
}

# Formats that count as PII even without a cue.
_UNAMBIGUOUS_FORMATS = {
    "phone": "(###) ###-####|###-###-####|+1 (###) ###-####",
    "number": "###-##-####|################|AA####################",
    "secret": "AKIA" + "AA#A" * 4,
}

_ALPHABETS = {
    "#": string.digits,
    "A": string.ascii_uppercase,
    "x": string.digits + "abcdef",
    "*": string.digits + string.ascii_letters,
}
_IDEOGRAPHS = range(0x4E00, 0xA000)
_WORD_WITH_DIGIT = re.compile(r"(?<!\S)(?=\S*\d)\S+")

# Number of top words by document frequency that are assumed to be non-PII in any context.
_N_COMMON_WORDS = 300

# Period -> repeat count. Every Nth example repeats one of its values to simulate a long document.
_REPEATS_BY_PERIOD = {500: 1000, 50: 50}

# An injected mention: (prefix, value, suffix, kind).
_Mention = tuple[str, str, str, str]


def get_cue_prefixes() -> list[list[str]]:
    """Return cue prefixes in groups: the weak cues, then the remaining cues of each PII kind."""
    cues_by_kind = (
        templates.split("|") for kind, templates in _CUES.items() if kind != "harmless"
    )
    groups = [
        _WEAK_CUES,
        *([cue for cue in cues if cue not in _WEAK_CUES] for cues in cues_by_kind),
    ]
    return [[cue.partition("{}")[0] for cue in group] for group in groups]


def generate_synthetic_examples(
    excerpts: Sequence[str], n_examples: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate texts and their injected PII spans, cycling through ``excerpts``.

    Words containing digits are removed from each excerpt first, since they may be unlabelled PII.
    """
    rng = random.Random(seed)
    cleaned = [_WORD_WITH_DIGIT.sub("", excerpt) for excerpt in excerpts] or [""]
    doc_freqs = Counter(
        word for excerpt in cleaned for word in dict.fromkeys(excerpt.split())
    )
    common_words = {
        word for word, _ in doc_freqs.most_common(_N_COMMON_WORDS) if word.isalpha()
    }
    indices = range(n_examples)
    return [
        _inject_personal_data(
            cleaned[i % len(cleaned)], _get_repeat_count(i + 1), common_words, rng
        )
        for i in indices
    ]


def _get_repeat_count(example_number: int) -> int:
    return next(
        (n for period, n in _REPEATS_BY_PERIOD.items() if example_number % period == 0),
        0,
    )


def _inject_personal_data(
    excerpt: str, n_repeats: int, common_words: set[str], rng: random.Random
) -> tuple[str, list[Span]]:
    words = [word for word in excerpt.split(" ") if word]
    words += (_generate_word(rng) for _ in range(40 - len(words)))
    words *= 1 + 4 * n_repeats // len(words)
    segments: list[_Mention] = [("", word, "", "harmless") for word in words]
    kinds = "harmless", "harmless", "name", rng.choice(["phone", "number", "secret"])
    non_pii_words = [
        word
        for word in words
        if word in common_words and word.capitalize() not in excerpt
    ] or ["a"]
    hard_negative = rng.choice(_COMMON_CUES).format(rng.choice(non_pii_words))
    segments.insert(rng.randint(0, len(segments)), ("", hard_negative, "", "harmless"))
    repeated_index = rng.randrange(len(kinds))
    for i, kind in enumerate(kinds):
        for mention in _generate_mentions(
            kind, n_repeats * (i == repeated_index), non_pii_words, rng
        ):
            segments.insert(rng.randint(0, len(segments)), mention)

    text, spans = "", []
    for prefix, value, suffix, kind in segments:
        start = len(text) + len(prefix)
        if kind != "harmless":
            spans.append(Span(kind, start, start + len(value)))
        text += f"{prefix}{value}{suffix} "
    return text[:-1], spans


def _generate_mentions(
    kind: str, n_repeats: int, non_pii_words: list[str], rng: random.Random
) -> list[_Mention]:
    """Generate one mention of a value with a cue, then full or partial repeats without one.

    If ``n_repeats`` is 0, a small random repeat count is used. Some names are capitalized entries
    of ``non_pii_words``, whose lowercase occurrences remain non-PII.
    """
    cue = rng.choice(_CUES[kind].split("|"))
    is_uncased = cue not in _WEAK_CUES and rng.random() < 0.3
    if kind == "name" and rng.random() < 0.1:
        value = rng.choice(non_pii_words).capitalize()
        repeats = [value] * (n_repeats or rng.choice([0, 1, 2])) * (len(value) > 2)
    elif kind == "secret" and is_uncased:
        value = "".join(_generate_word(rng) for _ in range(rng.randint(1, 4)))
        repeats = [value] * (n_repeats or rng.choice([0, 0, 1, 2]))
    elif kind == "name" and is_uncased:
        words = [_generate_word(rng) for _ in range(rng.choice([1, 2, 2, 3]))]
        if rng.random() < 0.15:
            words = ["".join(map(chr, rng.choices(_IDEOGRAPHS, k=rng.randint(2, 3))))]
        value = " ".join(words)
        repeats = rng.choices([value, *words], k=n_repeats or rng.choice([0, 1, 2, 3]))
    elif kind == "name" or (kind == "harmless" and rng.random() < 0.5):
        n_words = rng.choice([1, 2, 2] if kind == "name" else [1, 1, 2, 2, 3, 4, 8])
        words = [_generate_word(rng).capitalize() for _ in range(n_words)]
        value = " ".join(words)
        variants = [value, value.upper(), value.lower(), *words * 3]
        repeats = rng.choices(variants, k=n_repeats or rng.choice([0, 1, 2, 3, 7]))
    else:
        is_unambiguous = kind in _UNAMBIGUOUS_FORMATS and rng.random() < 0.3
        value_format = rng.choice(
            (_UNAMBIGUOUS_FORMATS if is_unambiguous else _VALUE_FORMATS)[kind].split(
                "|"
            )
        )
        value = "".join(rng.choice(_ALPHABETS.get(char, char)) for char in value_format)
        cue = "{}" if is_unambiguous else cue
        repeats = [value] * (n_repeats or rng.choice([0, 0, 1, 2]))

    # Only punctuation or a common word can mark the end of an uncased value.
    suffixes = ["", "", ",", "."]
    if is_uncased and kind in ("name", "secret"):
        suffixes = [*(f" {word}" for word in rng.choices(non_pii_words, k=4)), ",", "."]

    def build_mention(template: str, variant: str) -> _Mention:
        prefix, suffix = template.split("{}")
        return prefix, variant, suffix or rng.choice(suffixes), kind

    # The model must trust a cue even if all other mentions appear in typical non-PII contexts.
    sentence_start = _generate_word(rng) + rng.choice([". {}", ". {}", ".\n{}"])
    uncued_template = rng.choice(
        ["{}", "{}", sentence_start, rng.choice(_CUES["harmless"].split("|"))]
    )
    return [
        build_mention(cue, value),
        *(build_mention(uncued_template, repeat) for repeat in repeats),
    ]


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
