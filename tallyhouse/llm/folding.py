"""Deobfuscate abusive words by normalizing homoglyphs, leetspeak and invisible characters."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import to_list_array
from tallyhouse.llm.words import Words

# Cyrillic, Greek and Latin homoglyphs of each ASCII letter.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "вВЬьβΒʙ",
    "c": "сСᴄ",
    "d": "ԁᴅ",
    "e": "еЕεΕᴇ",
    "g": "ɡɢ",
    "h": "һнНΗʜ",
    "i": "іІιΙıɪ",
    "j": "јЈ",
    "k": "кКκΚᴋ",
    "l": "ӏʟ",
    "m": "мМΜᴍ",
    "n": "ηΝɴ",
    "o": "оОοΟᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛ",
    "r": "ʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}
# Leetspeak digits and symbols substituted for letters.
SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!",
    "o": "0",
    "s": "5$",
    "t": "7",
}

_DEOBFUSCATION_TABLE = {
    ord(char): letter
    for letter, chars in (*HOMOGLYPHS.items(), *SUBSTITUTIONS.items())
    for char in chars
}
_PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_EDGE_PUNCTUATION = ".,;:!?\"'()"
# Symbols count as letters only inside a word, except that a dollar sign may also start one.
_SEPARATOR = r"[@$!]*[^\p{L}\p{M}\p{N}@$!]+[@!]*|^[@!]+|[@$!]+$"


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize each text to lowercase, deobfuscated words separated by single spaces, without punctuation.

    Numbers keep their digits. Accents are preserved too, because they distinguish words in many languages.
    """
    words = Words.of(texts)
    trimmed = pc.ascii_trim(words.vocabulary, _EDGE_PUNCTUATION)
    non_plain = pc.invert(pc.match_substring_regex(trimmed, _PLAIN_WORD))
    normalized = pc.replace_with_mask(
        pc.utf8_lower(trimmed),
        non_plain,
        _deobfuscate_tokens(trimmed.filter(non_plain)),
    )
    words = words.only(pc.binary_length(normalized).to_numpy() > 0)
    return pc.binary_join(
        to_list_array(normalized.take(words.codes), words.counts),
        pa.scalar(" ", normalized.type),
    )


def _deobfuscate_tokens(tokens: pa.Array) -> pa.Array:
    visible = pc.replace_substring_regex(tokens, r"\p{Cf}+", "").to_pylist()
    normalized = pa.array(
        [unicodedata.normalize("NFKC", token) for token in visible], tokens.type
    )
    separated = pc.replace_substring_regex(normalized, _SEPARATOR, " ").to_pylist()
    return pa.array(
        [" ".join(map(_deobfuscate_word, token.split())) for token in separated],
        tokens.type,
    )


def _deobfuscate_word(word: str) -> str:
    return (
        word.translate(_DEOBFUSCATION_TABLE).lower()
        if any(map(str.isalpha, word))
        else word
    )
