"""Synthetic training examples for the secret tagger, for corpora with no labeled secrets.

Random credentials in common formats and similar-looking hard negatives are injected into corpus
passages. All values are randomly generated; none is a real credential.
"""

import base64
import random
import string
import uuid
from collections.abc import Iterator

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX_DIGITS = string.digits + "abcdef"
# Publicly documented prefixes of access tokens.
_KEY_PREFIXES = "ghp_ gho_ glpat- sk- sk_live_ sk_test_ rk_live_ AIza hf_ npm_ pypi- xoxb- SG.".split()
_SECRET_NAMES = (
    """password passwd pwd pass passphrase secret token key api_key apikey auth
    credential credentials access_key private_key client_secret auth_token db_pass
    session""".split()
)
_NON_SECRET_NAMES = (
    """name user host port version id path url email date mode level title timeout
    request_id region class model color order file""".split()
)
_ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    "{name}: {value}",
    '{name} = "{value}"',
    "{name}='{value}'",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    "<{name}>{value}</{name}>",
    "{name} => '{value}'",
    "the {name} is {value}.",
    'set_{name}("{value}")',
    "https://example.org/api?{name}={value}&page=2",
)
_SECRET_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://{word}:{value}@db.example.org/{word}",
    "https://{word}:{value}@example.org",
)
_BARE_VALUE_TEMPLATES = (
    "{value}",
    "{value}",
    "{value},",
    "{value}.",
    '"{value}"',
    "({value})",
)

# (text, is_secret)
LabeledSegment = tuple[str, bool]


def generate_example_segments(
    passage: str, pick: random.Random
) -> Iterator[LabeledSegment]:
    """Yield labeled segments of a passage with secrets and hard negatives injected between words.

    Some examples are formatted as a file instead, with one snippet per line.
    """
    words = passage.split(" ")
    plain_words = [word for word in words if word.isascii() and word.isalpha()] or [
        "sample"
    ]
    separator = "\n" if pick.random() < 0.2 else " "
    if separator == "\n":
        words = words[:3]
    cursor = 0
    for position in sorted(pick.choices(range(len(words) + 1), k=pick.randint(1, 4))):
        yield " ".join(words[cursor:position]) + separator * (position > cursor), False
        yield from _generate_snippet(pick, plain_words)
        yield separator, False
        cursor = position
    yield " ".join(words[cursor:]), False


def _generate_snippet(pick: random.Random, words: list[str]) -> list[LabeledSegment]:
    draw = pick.random()
    names = _SECRET_NAMES
    templates = (*_ASSIGNMENT_TEMPLATES, *_SECRET_TEMPLATES)
    if draw < 0.01:
        lines = (
            base64.b64encode(pick.randbytes(48)).decode()
            for _ in range(pick.randint(2, 4))
        )
        header, footer = (
            f"-----{marker} PRIVATE KEY-----" for marker in ("BEGIN", "END")
        )
        return [
            (f"{header}\n", False),
            ("\n".join(lines), True),
            (f"\n{footer}", False),
        ]
    if draw < 0.3:
        value = _generate_key(pick)
        templates = (*templates, *_BARE_VALUE_TEMPLATES * 2)
    elif draw < 0.45:
        value = _generate_password(pick, words)
    elif draw < 0.55:
        value = _generate_placeholder(pick, words)
    else:
        value = (_generate_numbered_word if draw < 0.67 else _generate_hard_negative)(
            pick, words
        )
        names = [*_NON_SECRET_NAMES, *words[:8]]
        templates = (*_ASSIGNMENT_TEMPLATES, *_BARE_VALUE_TEMPLATES * 2)
    name = pick.choice([str, str, str.upper, str.title])(pick.choice(names))
    prefix, suffix = pick.choice(templates).split("{value}")
    fields = {"name": name, "word": pick.choice(words)}
    return [
        (prefix.format(**fields), False),
        (value, draw < 0.45),
        (suffix.format(**fields), False),
    ]


def _random_string(
    pick: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(pick.choices(alphabet, k=pick.randint(min_length, max_length)))


def _generate_key(pick: random.Random) -> str:
    """Generate a key or token that is recognizable as a secret from its format alone."""
    body = _random_string(pick, _ALPHANUMERIC, 20, 48)
    url_safe_chars = _ALPHANUMERIC + "-_"
    return pick.choice(
        [
            body,
            pick.choice(_KEY_PREFIXES) + body,
            pick.choice(_KEY_PREFIXES) + _random_string(pick, url_safe_chars, 24, 48),
            f"{_random_string(pick, string.ascii_lowercase, 2, 6)}{pick.choice('_-')}{body}",
            f"xoxb-{_random_string(pick, string.digits, 10, 13)}-{body}",
            base64.b64encode(pick.randbytes(pick.randint(18, 48))).decode(),
            ".".join(
                prefix + _random_string(pick, url_safe_chars, 20, 50)
                for prefix in ("eyJ", "eyJ", "")
            ),
            _random_string(
                pick, pick.choice([_HEX_DIGITS, _HEX_DIGITS.upper()]), 32, 64
            ),
            _random_string(
                pick,
                pick.choice([str.upper, str.lower])(_ALPHANUMERIC) + string.digits,
                24,
                40,
            ),
        ]
    )


def _generate_password(pick: random.Random, words: list[str]) -> str:
    """Generate a password that is recognizable as a secret only from its context."""
    halves = (_random_string(pick, _ALPHANUMERIC, 4, 8) for _ in range(2))
    symbol = pick.choice(["", "", *"!#$%*-_"])
    return pick.choice([_generate_numbered_word(pick, words), symbol.join(halves)])


def _generate_numbered_word(pick: random.Random, words: list[str]) -> str:
    """Generate a word with a numeric suffix, usable as a weak password or a non-secret name."""
    case_fn = pick.choice([str.title, str.title, str.lower, str.upper])
    return case_fn(pick.choice(words)) + _random_string(pick, string.digits, 1, 4)


def _generate_placeholder(pick: random.Random, words: list[str]) -> str:
    """Generate a non-secret placeholder, such as a masked value or a variable reference."""
    word = pick.choice(words)
    placeholders = (
        "null",
        "None",
        "true",
        "*" * 8,
        word,
        f"${{{word.upper()}}}",
        f"<{word}>",
    )
    return pick.choice(
        [*placeholders, word, f"{word}.{pick.choice(_SECRET_NAMES)}", f"get_{word}()"]
    )


def _generate_hard_negative(pick: random.Random, words: list[str]) -> str:
    """Generate a non-secret value containing digits, punctuation or mixed case."""
    sampled_words = pick.choices(words, k=pick.randint(2, 4))
    number = _random_string(pick, string.digits, 1, 4)
    octets = [str(pick.randrange(256)) for _ in range(4)]
    return pick.choice(
        [
            str(uuid.UUID(int=pick.getrandbits(128), version=4)),
            _random_string(pick, string.digits, 1, 19),
            "-".join(_random_string(pick, string.digits, 3, 4) for _ in sampled_words),
            ".".join(octets),
            f"v{'.'.join(octets[:3])}",
            f"20{pick.randint(10, 40)}-0{pick.randint(1, 9)}-1{pick.randint(0, 9)}T10:45:00Z",
            f"{sampled_words[0]}.{number}@{sampled_words[1]}{pick.choice(['', number[0]])}.example.com",
            f"https://example.org/{'/'.join(sampled_words)}/{number}.html",
            sampled_words[0].lower()
            + "".join(map(str.title, sampled_words[1:]))
            + pick.choice(["", "", number]),
            "".join(map(str.title, sampled_words)),
            pick.choice([str.upper, str.lower, str.title])(
                pick.choice(["", "_", "-"]).join(sampled_words)
            ),
            "#" + _random_string(pick, _HEX_DIGITS, 6, 6),
            _random_string(pick, _HEX_DIGITS, 7, 10),
            pick.choice(_ALPHANUMERIC) * pick.randint(8, 60),
        ]
    )
