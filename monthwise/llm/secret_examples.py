"""Synthetic lines with and without secrets, used to train a scanner before any real findings are labelled.

Every value is randomly generated or built from common words. None is a real credential.
"""

import base64
import itertools
import random
import string
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

# Variable names for assignments, and the placeholders and references used in place of real secrets.
_KEY_NAMES = (
    "api_key",
    "token",
    "client_secret",
    "authToken",
    "access_key",
    "private_key",
    "secret",
    "apikey",
)
_PASSWORD_NAMES = ("password", "password", "passwd", "pwd", "pass", "passphrase", "pw")
_DIGEST_NAMES = (
    "commit",
    "sha256",
    "checksum",
    "etag",
    "revision",
    "integrity",
    "hash",
    "public_key",
)
_ID_NAMES = ("id", "request_id", "traceId", "uuid", "client_id", "key_id")
_SETTING_NAMES = (
    "port",
    "user",
    "host",
    "name",
    "version",
    "title",
    "password_length",
    "token_type",
    "key_size",
)
_NAME_PREFIXES = ("", "", "", "db_", "admin_", "app_", "smtp_", "my_")
_PLACEHOLDERS = (
    "YOUR_API_KEY_HERE",
    "x" * 20,
    "changeme",
    "<password>",
    "0123456789abcdef",
    "********",
    "null",
)
_REFERENCES = (
    "${SECRET_TOKEN}",
    "$PASSWORD",
    "os.environ[",
    "get_secret()",
    "{{vault_password}}",
    "self.password",
)
_PRODUCTION_PATHS = (
    "",
    "config/production.env",
    "deploy/values.yaml",
    "app/settings.py",
)
_SAMPLE_PATHS = ("tests/fixtures/client.py", "docs/examples/setup.md")
_WORDS = (
    "winter",
    "dragon",
    "monkey",
    "orange",
    "river",
    "coffee",
    "tiger",
    "admin",
    "welcome",
    "blue",
    "sun",
    "cat",
)
_ALPHANUMERIC = string.ascii_letters + string.digits

Line = tuple[str, str, str]


class SyntheticExample(NamedTuple):
    """A ``text`` containing a synthetic line, with the offsets of that line and of the value within it."""

    kind: str
    is_secret: bool
    path: str
    text: str
    line_start: int
    value_start: int
    value_end: int
    line_end: int


class _LineGenerator(random.Random):
    """Generates random values, and lines as (prefix, value, suffix) tuples."""

    words: Sequence[str] = _WORDS

    def word(self) -> str:
        return self.choice(self.choice([self.words, _WORDS]))

    def characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def hexadecimal(self) -> str:
        digits = self.randbytes(self.choice([8, 16, 20, 32])).hex()
        return self.choice([digits, digits, digits.upper()])

    def encoded(self, min_bytes: int = 12, max_bytes: int = 48) -> str:
        return base64.b64encode(
            self.randbytes(self.randint(min_bytes, max_bytes))
        ).decode()

    def identifier(self) -> str:
        return str(uuid.UUID(bytes=self.randbytes(16), version=4))

    def opaque(self) -> str:
        return self.choice(
            [
                self.hexadecimal(),
                self.characters(_ALPHANUMERIC, 10, 48),
                self.identifier(),
            ]
        )

    def issued(self) -> str:
        return self.choice(["key_", "sk-", "pat_", "tok_live_"]) + self.characters(
            _ALPHANUMERIC, 24, 48
        )

    def chosen_password(self) -> str:
        word = self.word()
        variant = self.choice(
            [
                word,
                word.title(),
                word.title().translate(str.maketrans("aeios", "@310$")),
            ]
        )
        return (
            variant
            + self.characters(string.digits, 1, 4)
            + self.choice(["", "", "!", "#", "?"])
        )

    def passphrase(self) -> str:
        parts = [self.word() for _ in range(self.randint(3, 4))] + [
            self.characters(string.digits, 1, 2)
        ]
        return self.choice("--._").join(self.sample(parts, len(parts)))

    def setting(self) -> str:
        number = self.characters(string.digits, 1, 5)
        return self.choice(
            [
                number,
                self.word(),
                "true",
                f"1.{number}",
                self.word() + number,
                self.passphrase(),
            ]
        )

    def assigned(self, names: Sequence[str], value: str) -> Line:
        name = self.choice(_NAME_PREFIXES) + self.choice(names)
        separator, suffix = self.choice(
            [(' = "', '"'), ("=", ""), (": ", ""), ('": "', '",'), (" = '", "';")]
        )
        return self.choice([name, name, name.upper()]) + separator, value, suffix


SECRET_GENERATORS: dict[str, Callable[[_LineGenerator], Line]] = {
    "random key": lambda g: g.assigned(_KEY_NAMES, g.opaque()),
    "hexadecimal key": lambda g: g.assigned(_KEY_NAMES, g.hexadecimal()),
    "base64 key": lambda g: g.assigned(_KEY_NAMES, g.encoded()),
    "issued token": lambda g: g.choice(
        [("", g.issued(), ""), g.assigned([*_KEY_NAMES, g.word()], g.issued())]
    ),
    "bearer token": lambda g: (
        "Authorization: Bearer ",
        g.characters(_ALPHANUMERIC + "_-", 20, 90),
        "",
    ),
    "chosen password": lambda g: g.assigned(_PASSWORD_NAMES, g.chosen_password()),
    "generated password": lambda g: g.assigned(
        _PASSWORD_NAMES, g.characters(_ALPHANUMERIC + "!#%*+-", 6, 24)
    ),
    "short password": lambda g: g.assigned(
        _PASSWORD_NAMES, g.word()[:5] + g.characters(string.digits, 1, 2)
    ),
    "passphrase": lambda g: g.assigned(_PASSWORD_NAMES, g.passphrase()),
    "login in a URL": lambda g: (
        f"postgres://{g.word()}:",
        g.word() + g.characters(_ALPHANUMERIC, 2, 9),
        "@db/main",
    ),
}
NON_SECRET_GENERATORS: dict[str, Callable[[_LineGenerator], Line]] = {
    "digest": lambda g: g.assigned(
        _DIGEST_NAMES, g.choice([g.hexadecimal(), g.encoded()])
    ),
    "id": lambda g: g.assigned(_ID_NAMES, g.opaque()),
    "unnamed data": lambda g: (
        "",
        g.choice([g.identifier(), g.hexadecimal(), g.encoded(12, 120)]),
        "",
    ),
    "nonce": lambda g: g.assigned(
        ("nonce", "salt", "state", "boundary"), g.choice([g.opaque(), g.encoded()])
    ),
    "data": lambda g: g.assigned(
        [g.word()], g.choice([g.opaque(), g.encoded(), g.chosen_password()])
    ),
    "image": lambda g: (
        f'<img src="data:image/{g.choice(["png", "gif"])};base64,',
        g.encoded(24, 300),
        '">',
    ),
    "id in a URL": lambda g: (
        f"https://{g.word()}.example/{g.word()}{g.choice(['/', '?v=', '/d/'])}",
        g.opaque(),
        "",
    ),
    "placeholder": lambda g: g.assigned(
        _KEY_NAMES + _PASSWORD_NAMES, g.choice(_PLACEHOLDERS + _REFERENCES)
    ),
    "setting": lambda g: g.assigned([*_SETTING_NAMES, g.word()], g.setting()),
    "prose": lambda g: (
        f"{g.word()}: ",
        g.choice(["", "_", "-"]).join(g.word() for _ in range(g.randint(1, 4))),
        "",
    ),
    "fixture": lambda g: g.assigned(_KEY_NAMES, g.opaque()),
}


def generate_synthetic_examples(
    docs: Sequence[tuple[str, str]], count: int, seed: int
) -> Iterator[SyntheticExample]:
    """Cycle through all line kinds, inserting each line between two words of a random (path, text) in ``docs``."""
    rng = _LineGenerator(seed)
    generators = SECRET_GENERATORS | NON_SECRET_GENERATORS
    for kind in itertools.islice(itertools.cycle(generators), count):
        path, doc_text = rng.choice(docs or [("", "")])
        words = doc_text.split(" ")
        rng.words = [
            word for word in words if word.isascii() and word.isalpha()
        ] or _WORDS
        index, separator = rng.randint(0, len(words)), rng.choice(" \n")
        before, after = (
            " ".join(side) if rng.random() < 0.9 else ""
            for side in (words[:index], words[index:])
        )
        parts = [before + separator, *generators[kind](rng)]
        path = rng.choice(
            _SAMPLE_PATHS if kind == "fixture" else [path, path, *_PRODUCTION_PATHS]
        )
        text = "".join([*parts, separator, after])
        yield SyntheticExample(
            kind,
            kind in SECRET_GENERATORS,
            path,
            text,
            *itertools.accumulate(map(len, parts)),
        )
