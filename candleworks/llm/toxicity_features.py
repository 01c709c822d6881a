"""Extract dense text features for the toxicity classifier."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candleworks.llm.text import Words, matches

# Common English insults and swear words.
SEED_WORDS = """
    arsehole asshole bastard bitch clown coward creep cretin crap damn dickhead disgusting dumb
    dumbass filth fool freak fuck fucker fucking garbage hate idiot idiotic idiots imbecile jerk
    liar loser losers moron morons pathetic pig prick scum scumbag shit slut stupid trash ugly
    useless vile whore worthless
""".split()

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself you're u ur tu toi ton tes vous votre vos du dich dir dein deine euch
    tú usted ustedes vosotros
""".split()

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

# Besides whole words, the lexicon holds stems of these lengths, which catch unseen inflections.
_STEM_LENGTHS = (4, 5, 7)

# An insult within this many words of a second-person pronoun counts as addressed to the reader.
_PROXIMITY_WINDOW = 4

# Rates are normalized by word count. A word's offence score is its maximum weight in any lexicon.
FEATURES = (
    "log_words",
    "offence_rate",
    "offence_total",
    "seed_rate",
    "word_rate",
    "word_max",
    "stem_rate",
    "second_person_rate",
    "addressed_rate",
    "capitals_rate",
    "punctuation_rate",
    "disguised_rate",
    "disguised_offence_rate",
)


class Lexicon(NamedTuple):
    """Terms with their kinds (see :func:`terms_by_kind`) and weights between 0 and 1.

    Row ``f`` of ``weights`` is fitted with fold ``f`` held out, and the last row on all folds.
    """

    kinds: np.ndarray
    terms: pa.Array
    weights: np.ndarray


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, strip punctuation, and undo obfuscation such as "1d10t" or "i.d.i.o.t"."""
    words = pc.utf8_lower(words)
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    trimmed = pc.replace_substring_regex(
        words.filter(is_non_alpha), r"^[^\pL\d@$]+|[^\pL\d]+$", ""
    )
    validity, offsets, data = trimmed.buffers()
    translated = pa.py_buffer(
        data.to_pybytes().translate(_LEETSPEAK_TABLE) if data else b""
    )
    decoded = pa.Array.from_buffers(
        trimmed.type, len(trimmed), [validity, offsets, translated]
    )
    return pc.replace_with_mask(
        words, is_non_alpha, pc.replace_substring_regex(decoded, r"[-._*]", "")
    )


def terms_by_kind(words: pa.Array) -> list[pa.Array]:
    """Return the normalized words, followed by their stems for each of ``_STEM_LENGTHS``."""
    normalized = normalize_words(words)
    return [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in _STEM_LENGTHS),
    ]


def dense_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray | None = None
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, all zeros for a text without words.

    ``folds`` selects the row of out-of-fold lexicon weights for each training example.
    """
    words = Words(texts)
    vocabulary = words.vocabulary
    codes = words.codes
    text_idx = words.text_index()
    terms = terms_by_kind(vocabulary)
    fold = -1 if folds is None else folds[text_idx]

    def is_in_list(word_list: list[str]) -> np.ndarray:
        mask = pc.is_in(terms[0], pa.array(word_list, vocabulary.type))
        return mask.to_numpy(zero_copy_only=False)[codes]

    def lookup_weights(kind: int) -> np.ndarray:
        kind_mask = lexicon.kinds == kind
        term_idx = pc.index_in(
            terms[kind], lexicon.terms.filter(kind_mask).cast(vocabulary.type)
        )
        padded_weights = np.pad(lexicon.weights[:, kind_mask], ((0, 0), (0, 1)))
        return padded_weights[fold, term_idx.fill_null(-1).to_numpy()[codes]]

    is_seed = is_in_list(SEED_WORDS)
    is_pronoun = is_in_list(SECOND_PERSON_WORDS)
    word_weights = lookup_weights(0)
    stem_weights = np.max(
        [lookup_weights(kind) for kind in range(1, len(terms))], axis=0
    )
    offence_scores = np.maximum(is_seed, np.maximum(word_weights, stem_weights))
    is_obfuscated = matches(
        vocabulary, r"\pL[\d@$*!]+\pL|^[\d@$]\pL{3}|(\pL[-._*]){3}"
    )[codes]
    features = {
        "log_words": np.log1p(words.counts),
        "offence_rate": words.rate(offence_scores),
        "offence_total": words.per_text(offence_scores),
        "seed_rate": words.rate(is_seed),
        "word_rate": words.rate(word_weights),
        "word_max": words.per_text(word_weights, np.maximum),
        "stem_rate": words.rate(stem_weights),
        "second_person_rate": words.rate(is_pronoun),
        "addressed_rate": words.rate(
            offence_scores * _is_near_marked(is_pronoun, text_idx)
        ),
        "capitals_rate": words.rate(
            matches(vocabulary, r"^\PL*\p{Lu}{2}\P{Ll}*$")[codes]
        ),
        "punctuation_rate": words.rate(matches(vocabulary, r"[!?]")[codes]),
        "disguised_rate": words.rate(is_obfuscated),
        "disguised_offence_rate": words.rate(offence_scores * is_obfuscated),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _is_near_marked(is_marked: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Flag the words within ``_PROXIMITY_WINDOW`` positions of a marked word in the same text."""
    is_near = np.zeros(len(is_marked), bool)
    marked_idx = np.flatnonzero(is_marked)
    for offset in range(-_PROXIMITY_WINDOW, _PROXIMITY_WINDOW + 1):
        positions = (marked_idx + offset).clip(0, len(is_near) - 1)
        is_near[positions[text_idx[positions] == text_idx[marked_idx]]] = True
    return is_near
