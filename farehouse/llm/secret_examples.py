"""Synthetic training data for the secret tagger: random credentials and hard negatives inserted into corpus passages.

Real leaked secrets are too rare and too sensitive to train on. All values here are random; none is a real credential.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# Template syntax: <b20-30> expands to 20 to 30 random characters from alphabet b, {name} expands to a random entry of
# _PLACEHOLDER_VALUES[name], and « » delimit a secret.
_ALPHABETS = {
    "d": digits,
    "x": digits + "abcdef",
    "l": ascii_lowercase,
    "C": ascii_uppercase,
    "U": ascii_uppercase + digits,
    "a": ascii_letters + digits,
    "b": ascii_letters + digits + "+/",
    "u": ascii_letters + digits + "-_",
    "s": "!#$%&*@",
    "e": "éèüñßÉÈÜÑÓжЖ語",
}

_PLACEHOLDER_VALUES = {
    "key": [
        "api_key",
        "apiKey",
        "API_KEY",
        "secret",
        "client_secret",
        "SECRET_KEY",
        "secret_access_key",
        "token",
        "auth_token",
        "ACCESS_TOKEN",
        "private_key",
        "signing_key",
        "x-api-key",
        "credential",
        "auth",
        "key",
    ],
    "pass": [
        "password",
        "Password",
        "passwd",
        "pwd",
        "pass",
        "DB_PASSWORD",
        "DB_PASS",
        "passphrase",
        "Passwort",
    ],
    "is": [" = ", "=", ": ", " := ", " => ", " is ", " "],
    "marked": [
        "AKIA<U16>",
        "ASIA<U16>",
        "ghp_<a36>",
        "gho_<a36>",
        "github_pat_<a22>_<a59>",
        "glpat-<u20>",
        "sk-<a32-48>",
        "sk_live_<a24>",
        "xoxb-<d12>-<d12>-<a24>",
        "AIza<u35>",
        "npm_<a36>",
        "hf_<a34>",
        "SG.<u22>.<u43>",
        "eyJ<u17-33>.eyJ<u30-90>.<u43>",
    ],
    "opaque": [
        "<a16-48>",
        "<b24-64>",
        "<u20-44>",
        "<x32>",
        "<x40>",
        "<U20-32>",
        "{marked}",
    ],
    "chosen": [
        "<C1><l4-8><d2-4>",
        "<l5-9><d1-3>",
        "<a9-16>",
        "<C1><l3-6><d1><s1><l2-4><d2>",
        "<a5-8><s1><a5-8>",
    ],
    "field": [
        "name",
        "id",
        "user",
        "host",
        "version",
        "path",
        "title",
        "request_id",
        "model",
        "color",
        "max_tokens",
    ],
    "plain": [
        "<l4-9>.<d1-3>@<l4><d1>.example.com",
        "<l3-12>@example.org",
        "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
        "<d16>",
        "<d1-9>",
        "+1 (<d3>) <d3>-<d4>",
        "<d4>-<d2>-<d2>",
        "v<d1>.<d1-2>.<d1>",
        "<x8>-<x4>-<x4>-<x4>-<x12>",
        "<l3-8>_<l3-8>",
        "get<C1><l3-7><C1><l3-7><C1><l2-6>",
        "<C3-7>_<C3-8>",
        "/usr/<l3-6>/<l4-8><d1>/<l3-9>.txt",
        "<l18-34>",
        "<C1><l12-28>",
        "<C8-24>",
        "https://example.com/<l4-9>/<d2-6>",
        "<C2> <C2>-<C2> <d1>.<d1>",
        "#<x6>",
        "<C1-5><e1><C1-4><e0-2><C0-9>",
        "<C0-1><l1-5><e1><l1-4><e0-2><l0-9>",
    ],
}

_LEAK_TEMPLATES = [
    '{key}{is}"«{opaque}»"',
    "{key}{is}'«{opaque}»'",
    "{key}{is}«{opaque}»",
    '"{key}": "«{opaque}»",',
    '{pass}{is}"«{chosen}»"',
    "{pass}{is}«{chosen}»",
    '"{pass}": "«{chosen}»",',
    "--{pass} «{chosen}»",
    "Authorization: Bearer «{opaque}»",
    "Authorization: Basic «<b24-40>»",
    "«{marked}»",
    '("«{marked}»")',
    "«{marked}»<s0-3>",
    "{pass} is «{chosen}»",
    "postgres://<l4-8>:«{chosen}»@<l5>.example.com/<l4>",
    "-----BEGIN PRIVATE KEY-----\n«MII<b61>\n<b64>\n<b64>\n<b20-60>»\n-----END PRIVATE KEY-----",
]

_HARD_NEGATIVE_TEMPLATES = [
    "{plain}",
    "{plain}<s0-3>",
    "{plain}<s2-3> {plain}",
    '{field}{is}"{plain}"',
    "{field}{is}{plain}",
    '"{field}": "{plain}",',
    "{field}{is}<l4-8><d1-3>",
    "<C1><l4-8><d1-4>",
    "commit <x40>",
    "sha256: <x64>",
    "the {pass} is <l4-10>",
    "a {key} of <l3-9>",
    "{pass} <l2-9> <l2-9>",
    "{key} <l2-12>",
    "{pass}{is}********",
    '{key} = os.environ["<C3-7>_KEY"]',
    "{key}{is}None",
    "Version <d1>.<d1>.",
    "",
]

_CHOICE = re.compile(r"\{(\w+)\}")
_DRAW = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")


class Example(NamedTuple):
    """A training text with its file or source name and its secret spans as (start, end) code point offsets."""

    text: str
    source: str
    secrets: list[tuple[int, int]]


def _fill_template(template: str, rng: Random) -> str:
    def sample_chars(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    while _CHOICE.search(template):
        template = _CHOICE.sub(
            lambda match: rng.choice(_PLACEHOLDER_VALUES[match[1]]), template
        )
    return _DRAW.sub(sample_chars, template)


def generate_synthetic_examples(
    passages: Sequence[tuple[str, str]], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` examples, each with a synthetic secret or a hard negative inserted at a word boundary.

    ``passages`` are (text, source) pairs that must not already contain secrets.
    """
    rng = Random(seed)
    for i in range(count):
        text, source = (
            passages[i % len(passages)]
            if passages
            else (_fill_template("<l2-9> " * 8, rng), "")
        )
        snippet = _fill_template(
            rng.choice(_LEAK_TEMPLATES if i % 2 else _HARD_NEGATIVE_TEMPLATES), rng
        )
        pos = rng.choice([0, *(space.end() for space in re.finditer(r"\s", text))])
        secrets = [
            (pos + match.start(), pos + match.end() - 2)
            for match in re.finditer("«[^»]*»", snippet)
        ]
        yield Example(
            f"{text[:pos]}{re.sub('[«»]', '', snippet)} {text[pos:]}".rstrip(),
            source,
            secrets,
        )
