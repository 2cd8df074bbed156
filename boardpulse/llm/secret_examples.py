"""Synthetic labelled examples for bootstrapping the secret classifier until a team has its own findings.

Every value is randomly generated to match a common credential format or a typical scanner false
positive. None is or ever was a real secret.
"""

import string
import uuid
from random import Random

from boardpulse.llm.secret_rules import Candidate, find_candidates

_BASE62 = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_SPECIAL_CHARS = "!#$%&*?@^~"

# Credential formats: a prefix, then the alphabet, minimum length and maximum length of the random part.
_KEY_FORMATS = (
    ("", _BASE62, 20, 64),
    ("", _BASE62 + "+/", 32, 88),
    ("", _BASE62 + "-_", 24, 64),
    ("", _HEX, 32, 64),
    ("AIza", _BASE62 + "-_", 35, 35),
    ("AKIA", string.ascii_uppercase + string.digits, 16, 16),
    ("ASIA", string.ascii_uppercase + "234567", 16, 16),
    ("eyJ", _BASE62 + "-_.", 60, 120),
    ("ghp_", _BASE62, 36, 36),
    ("glpat-", _BASE62 + "-_", 20, 20),
    ("sk-", _BASE62, 32, 48),
    ("sk_live_", _BASE62, 24, 32),
    ("xoxb-", _BASE62 + "-", 40, 52),
)
# Config keys that hold credentials, and benign keys for negative examples.
_SECRET_NAMES = "access_key api_key auth credential pass passphrase password private_key pwd secret token".split()
_BENIGN_NAMES = "author build class contact created file host id name note order path region title user version".split()
_WORDS = (
    "account and buffer cache client config count data default event export factory file for from get handler image "
    "in index is item list load manager model of order page parse read report request response server service set "
    "status string table test the to update user value view window with write"
).split()
_ONSETS = "b ch d f g h k l m n nd nt p qu r s sch sh st t th tr v wh z".split()
_VOWELS = "a ai au e ea ei en er i ing ion o on ou u".split()


def example(number: int) -> tuple[Candidate, bool]:
    """Return a deterministic ``(candidate, is_secret)`` pair seeded by ``number``. Even numbers are secrets."""
    rng, is_secret = Random(number), number % 2 == 0
    while True:
        before, value, after = generate_example(rng, is_secret)
        for start, candidate in find_candidates(before + value + after):
            if len(before) <= start < len(before) + len(value):
                return candidate, is_secret


def generate_example(rng: Random, is_secret: bool) -> tuple[str, str, str]:
    """Generate a ``(before, value, after)`` tuple. The scanner may not detect the value as a candidate."""
    prefix, value = _random_secret(rng) if is_secret else _random_benign_value(rng)
    quotes = ['"', "'"] if " " in value else ["", "", '"', "'"]
    quote = rng.choice(quotes) if prefix.rstrip().endswith((":", "=")) else ""
    before = (
        _random_prose(rng) + rng.choice(" \n") + prefix + quote
        if rng.random() < 0.9
        else prefix + quote
    )
    after = quote + (
        rng.choice([" ", " ", "\n", ", ", ". "]) + _random_prose(rng)
        if rng.random() < 0.9
        else ""
    )
    return before, value, after


def _random_secret(rng: Random) -> tuple[str, str]:
    prefix, alphabet, min_length, max_length = rng.choice(_KEY_FORMATS)
    key = prefix + _random_string(rng, alphabet, min_length, max_length)
    password = rng.choice(
        [
            _random_string(rng, _BASE62, 8, 20),
            _random_string(rng, _HEX, 12, 31),
            _random_word(rng).title() + _random_digits(rng, 2, 6),
        ]
    )
    for special_char in (
        _random_string(rng, _SPECIAL_CHARS, 1, 4) if rng.random() < 0.4 else ""
    ):
        position = rng.randint(0, len(password))
        password = password[:position] + special_char + password[position:]
    assignment = _random_assignment_prefix(rng, _SECRET_NAMES)
    return rng.choice(
        [
            ("", key),
            ("", key),
            ("Bearer ", key),
            (assignment, key),
            (assignment, password),
            (assignment, password),
        ]
    )


def _random_benign_value(rng: Random) -> tuple[str, str]:
    words = [_random_word(rng) for _ in range(rng.randint(2, 5))]
    number = _random_digits(rng, 1, 4)
    year = rng.randint(1990, 2039)
    if rng.random() < 0.1:
        host = ".".join(
            [
                words[0] + number,
                *words[1:3],
                rng.choice(["com", "org", "net", "io", "de", "fr"]),
            ]
        )
        return (
            rng.choice(
                [
                    "",
                    f"{_random_word(rng)}@",
                    f"{_random_word(rng)}.{_random_digits(rng, 1, 4)}@",
                ]
            ),
            host,
        )
    if rng.random() < 0.2:
        punctuated_values = [
            _random_prose(rng).capitalize() + rng.choice(["", "!", "?"]),
            f"{words[0]}{rng.choice(['', '.'])}{number}@{words[1]}.{rng.choice(['com', 'org', 'net'])}",
            f"https://{words[0]}.org/{'/'.join(words[1:])}{rng.choice('/?#')}{number}",
            f"{words[0]}.{words[1]}({rng.choice([number, words[-1]])})",
            rng.choice(["{}[{}]", "[{},{}]", "({}+{})", "{}({}", "%({})s/{}"]).format(
                *words
            ),
            rng.choice("=-") * rng.randint(8, 40),
            f"{year}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}T{rng.randrange(24):02}:30:00",
        ]
        placeholders = [
            "${" + "_".join(words).upper() + "}",
            f"<{'-'.join(words)}>",
            "*" * rng.randint(8, 16),
        ]
        if rng.random() < 0.2:
            return _random_assignment_prefix(rng, _SECRET_NAMES), rng.choice(
                placeholders
            )
        return _random_assignment_prefix(
            rng, rng.choice([_BENIGN_NAMES, words])
        ), rng.choice(punctuated_values)
    values = [
        words[0] + "".join(map(str.title, words[1:])) + rng.choice(["", number]),
        "".join(map(str.title, words)) + rng.choice(["", number, f"V{number}"]),
        rng.choice("_-.").join(words) + rng.choice(["", number, f"_v{number}"]),
        "_".join(words).upper() + rng.choice(["", number]),
        "".join(words) + rng.choice(["", number]),
        rng.choice(["/", "//www.", ""])
        + "/".join(words)
        + number
        + rng.choice(["", ".html", ".py", ".png"]),
        f"{words[0]}-{rng.randrange(12)}.{rng.randrange(40)}.{number}-{rng.choice(['rc1', 'x86_64', 'py3'])}",
        f"{year}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}T{_random_digits(rng, 2, 6)}",
        f"{words[0][:3].upper()}{rng.choice(['', '-'])}{year}{_random_digits(rng, 4, 16)}",
        str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        _random_digits(rng, 8, 16),
    ]
    return rng.choice(
        [
            "",
            "",
            _random_assignment_prefix(rng, _BENIGN_NAMES),
            _random_assignment_prefix(rng, words),
        ]
    ), rng.choice(values)


def _random_assignment_prefix(rng: Random, names: list[str]) -> str:
    name = rng.choice(["", "", f"{_random_word(rng)}_"]) + rng.choice(names)
    name = rng.choice([name, name, name.upper(), name.title(), f'"{name}"'])
    padded_separator = rng.choice(":=") + rng.choice(["\t", " " * rng.randint(2, 40)])
    return name + rng.choice(["=", "=", " = ", ": ", ": ", ":", padded_separator])


def _random_prose(rng: Random) -> str:
    suffixes = rng.choices(["", "", "", "", ",", ".", "\u00e9"], k=rng.randint(1, 6))
    return " ".join(_random_word(rng) + suffix for suffix in suffixes)


def _random_word(rng: Random) -> str:
    if rng.random() < 0.5:
        return rng.choice(_WORDS)
    return "".join(
        rng.choice(_ONSETS) + rng.choice(_VOWELS) for _ in range(rng.randint(1, 3))
    )


def _random_digits(rng: Random, min_length: int, max_length: int) -> str:
    return _random_string(rng, string.digits, min_length, max_length)


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
