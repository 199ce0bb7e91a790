"""Snowball English ("Porter2") stemmer, used by the full-text analyzer.

Written from the published description of the English (Porter2) stemming algorithm on the
Snowball project site. Vowels are ``a e i o u y``; any other character is a non-vowel and is
kept. Words of one or two letters are returned unchanged. It runs on distinct tokens only;
see ``weft.operators.fulltext``.
"""

from __future__ import annotations

_V = frozenset("aeiouy")
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_LI_ENDING = frozenset("cdeghkmnrt")

# Whole-word exceptions of the algorithm: irregular forms and words left unchanged.
_EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}

# Words left unchanged once step 1a has run.
_EXCEPTIONS_AFTER_1A = frozenset(
    ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"]
)

# Prefixes whose end marks the start of region R1.
_R1_PREFIXES = ("gener", "commun", "arsen")

_STEP2 = (
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"),
    ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
    ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"), ("ousli", "ous"),
    ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
    ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", ""),
)

_STEP3 = (
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
    ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
)

_STEP4 = (
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti", "ous",
    "ive", "ize", "ion", "al", "er", "ic",
)


def _region_after(word: str, start: int) -> int:
    """Position after the first non-vowel that follows a vowel, searching from start."""
    n = len(word)
    i = start
    while i < n and word[i] not in _V:
        i += 1
    if i >= n:
        return n
    i += 1
    while i < n and word[i] in _V:
        i += 1
    if i >= n:
        return n
    return i + 1


def _short_syllable_at_end(w: str) -> bool:
    n = len(w)
    if n >= 3 and w[-1] not in _V and w[-1] not in "wxY" and w[-2] in _V and w[-3] not in _V:
        return True
    return n == 2 and w[0] in _V and w[1] not in _V


def _longest(word: str, suffixes):
    """The entry of suffixes (a string or a (suffix, replacement) pair) with the longest
    suffix that ends word, or None."""
    best, best_len = None, -1
    for item in suffixes:
        s = item[0] if isinstance(item, tuple) else item
        if len(s) > best_len and word.endswith(s):
            best, best_len = item, len(s)
    return best


def snowball_stem(word: str) -> str:
    """Return the Snowball English stem of a lower-case word."""
    if word is None:
        return None
    if word in _EXCEPTIONS:
        return _EXCEPTIONS[word]
    if len(word) <= 2:
        return word

    if word.startswith("'"):
        word = word[1:]
    chars = list(word)
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or chars[i - 1] in _V):
            chars[i] = "Y"
    w = "".join(chars)

    p1 = None
    for prefix in _R1_PREFIXES:
        if w.startswith(prefix):
            p1 = len(prefix)
            break
    if p1 is None:
        p1 = _region_after(w, 0)
    p2 = _region_after(w, p1)

    # Step 0: possessive endings.
    for s in ("'s'", "'s", "'"):
        if w.endswith(s):
            w = w[: -len(s)]
            break

    # Step 1a.
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ied") or w.endswith("ies"):
        w = w[:-2] if len(w) > 4 else w[:-1]
    elif w.endswith("us") or w.endswith("ss"):
        pass
    elif w.endswith("s"):
        if any(c in _V for c in w[:-2]):
            w = w[:-1]

    if w in _EXCEPTIONS_AFTER_1A:
        return w.replace("Y", "y")

    # Step 1b.
    suffix = _longest(w, ("eedly", "ingly", "edly", "eed", "ing", "ed"))
    if suffix in ("eed", "eedly"):
        if len(w) - len(suffix) >= p1:
            w = w[: -len(suffix)] + "ee"
    elif suffix is not None:
        stem = w[: -len(suffix)]
        if any(c in _V for c in stem):
            w = stem
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif w.endswith(_DOUBLES):
                w = w[:-1]
            elif len(w) == p1 and _short_syllable_at_end(w):
                w += "e"

    # Step 1c.
    if len(w) > 2 and w[-1] in "yY" and w[-2] not in _V:
        w = w[:-1] + "i"

    # Step 2.
    rule = _longest(w, _STEP2)
    if rule is not None:
        s, rep = rule
        if len(w) - len(s) >= p1:
            if s == "ogi":
                if w[: -len(s)].endswith("l"):
                    w = w[: -len(s)] + rep
            elif s == "li":
                if len(w) > 2 and w[-3] in _LI_ENDING:
                    w = w[:-2]
            else:
                w = w[: -len(s)] + rep

    # Step 3.
    rule = _longest(w, _STEP3)
    if rule is not None:
        s, rep = rule
        if len(w) - len(s) >= p1:
            if s == "ative":
                if len(w) - len(s) >= p2:
                    w = w[: -len(s)]
            else:
                w = w[: -len(s)] + rep

    # Step 4.
    s = _longest(w, _STEP4)
    if s is not None and len(w) - len(s) >= p2:
        if s == "ion":
            if len(w) > 3 and w[-4] in "st":
                w = w[:-3]
        else:
            w = w[: -len(s)]

    # Step 5.
    if w.endswith("e"):
        at = len(w) - 1
        if at >= p2 or (at >= p1 and not _short_syllable_at_end(w[:-1])):
            w = w[:-1]
    elif w.endswith("l"):
        if len(w) - 1 >= p2 and len(w) > 1 and w[-2] == "l":
            w = w[:-1]

    return w.replace("Y", "y")
