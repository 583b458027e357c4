"""Labelled training data for the secret tagger. Credentials are randomly generated in public formats; none is real."""

import string
import uuid
from collections.abc import Sequence
from random import Random

# A text and the (start, end) span of each secret in it.
Example = tuple[str, list[tuple[int, int]]]

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE32 = string.ascii_uppercase + "234567"
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"

_WORDS = """account amber backup client config default handler harbor index manager meadow network orange planet report
    request river server session silver summer system tiger update user value window winter""".split()
_SECRET_NAMES = """password passwd pwd passphrase secret token api_key apiKey access_key auth_token client_secret
    private_key credentials db_pass secret_key X-Api-Key Passwort Kennwort contraseña""".split()
_PLAIN_NAMES = "id name host port version path url user commit checksum request_id color timeout key_size email".split()

_ASSIGNMENT_TEMPLATES = [
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{} = '{}'",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "--{} {}",
]
_ASSIGNMENT_TEMPLATES += [
    'const {} = "{}";',
    "connect({}='{}')",
    "the {} is {}",
    "my {} is {} so keep it safe",
]
_AUTH_HEADER_TEMPLATES = [
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "curl -H 'Authorization: token {}'",
]
_AUTH_HEADER_TEMPLATES += ["use {} to log in"]
_NEGATIVE_EXAMPLES = [
    "Forgot your password? Reset it here.",
    "The secret of a good soup is time, and the key is patience.",
    "Each token is mapped to a vector.",
    "The password is stored encrypted, and the token is valid for 30 days.",
    "Your password must have 12 characters.",
    "password = input()",
    "token = os.environ['TOKEN']",
    "api_key: ${API_KEY}",
    "secret = None",
    "token = <SECRET>",
    "key = value",
    "auth: true",
]


def generate_synthetic_examples(
    n_examples: int, background: Sequence[str] = (), seed: int = 0
) -> list[Example]:
    """Generate secrets and hard negatives, surrounded by `background` text or configuration lines."""
    rng = Random(seed)
    examples = (
        _generate_secret(rng) if i % 2 else (_generate_hard_negative(rng), [])
        for i in range(n_examples)
    )
    return [_add_context(rng, example, background) for example in examples]


def _random_string(
    rng: Random, alphabet: str, min_length: int, max_length: int = 0
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _generate_pem_block(rng: Random, label: str) -> tuple[str, str]:
    lines = [_random_string(rng, _BASE64, 64) for _ in range(rng.randint(1, 5))] + [
        _random_string(rng, _BASE64, 12, 60) + "="
    ]
    return f"-----BEGIN {label}-----\n{{}}\n-----END {label}-----", "\n".join(lines)


def _generate_secret(rng: Random) -> Example:
    provider_token = rng.choice(
        [
            rng.choice(["AKIA", "ASIA"]) + _random_string(rng, _BASE32, 16),
            rng.choice(["ghp_", "gho_", "npm_", "hf_", "sk-", "sk_live_"])
            + _random_string(rng, _ALPHANUMERIC, 24, 48),
            rng.choice(["AIza", "glpat-"]) + _random_string(rng, _URL_SAFE, 20, 35),
            f"xoxb-{_random_string(rng, string.digits, 11)}-{_random_string(rng, _ALPHANUMERIC, 24)}",
            ".".join(
                prefix + _random_string(rng, _URL_SAFE, 20, 60)
                for prefix in ("eyJ", "eyJ", "")
            ),
        ]
    )
    opaque_key = _random_string(
        rng, rng.choice([_HEX, _ALPHANUMERIC, _BASE64]), 16, 48
    ) + rng.choice(["", "", "", "=", "=="])
    password = rng.choice(
        [
            rng.choice(_WORDS).title()
            + _random_string(rng, string.digits, 1, 4)
            + rng.choice(["", "!", "#"]),
            rng.choice(_WORDS) + _random_string(rng, string.digits, 1, 4),
            _random_string(rng, _ALPHANUMERIC, 8, 16),
            rng.choice("!@#$%&*").join(
                _random_string(rng, _ALPHANUMERIC, 3, 7)
                for _ in range(rng.randint(2, 3))
            ),
        ]
    )
    name = rng.choice([str, str, str.upper, str.title])(rng.choice(_SECRET_NAMES))
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(name, "{}")
    template, value = rng.choice(
        [
            *[
                (assignment, value)
                for value in (
                    provider_token,
                    opaque_key,
                    opaque_key,
                    password,
                    password,
                    password,
                )
            ],
            ("{}", provider_token),
            (
                rng.choice(_AUTH_HEADER_TEMPLATES),
                rng.choice([provider_token, opaque_key]),
            ),
            (
                f"{rng.choice(['postgres', 'https', 'redis'])}://{rng.choice(_WORDS)}:{{}}@db.example.com",
                opaque_key[:14],
            ),
            _generate_pem_block(
                rng, rng.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY"
            ),
        ]
    )
    start = template.index("{}")
    return template.format(value), [(start, start + len(value))]


def _generate_hard_negative(rng: Random) -> str:
    words = rng.sample(_WORDS, 4)
    number = _random_string(rng, string.digits, 1, 4)
    value = rng.choice(
        [
            str(uuid.UUID(int=rng.getrandbits(128))),
            f"https://www.example.com/{'/'.join(words)}/{number}",
            f"{words[0]}.{number}@{words[1]}{number[0]}.example.org",
            words[0]
            + "".join(word.title() for word in words[1:])
            + rng.choice(["", number]),
            rng.choice([str, str.upper])(rng.choice(["_", "-", ""]).join(words)),
            ".".join(str(rng.randint(0, 255)) for _ in range(rng.randint(2, 4))),
            f"+1 ({_random_string(rng, string.digits, 3)}) 555-{_random_string(rng, string.digits, 4)}",
            f"20{rng.randint(10, 30)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}:00:00Z",
            _random_string(rng, string.digits, 1, 19),
            words[0] + number,
        ]
    )
    template, body = _generate_pem_block(rng, rng.choice(["CERTIFICATE", "PUBLIC KEY"]))
    digest = f"{rng.choice(['commit', 'sha256:', 'md5', 'revision'])} {_random_string(rng, _HEX, 7, 64)}"
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice(_PLAIN_NAMES), value
    )
    return rng.choices(
        [
            value,
            assignment,
            rng.choice(_NEGATIVE_EXAMPLES),
            digest,
            template.format(body),
        ],
        [6, 6, 4, 1, 1],
    )[0]


def _add_context(rng: Random, example: Example, background: Sequence[str]) -> Example:
    use_background = bool(background) and rng.random() < 0.7

    def sample_context_line() -> str:
        if use_background:
            return rng.choice(background)
        return rng.choice(
            [
                rng.choice(_NEGATIVE_EXAMPLES),
                f"{rng.choice(_PLAIN_NAMES)} = {rng.choice(_WORDS)}",
            ]
        )

    separator = rng.choice("  \n") if use_background else rng.choice(" \n\n")
    (prefix,) = rng.choices([sample_context_line() + separator, ""], [4, 1])
    (suffix,) = rng.choices([separator + sample_context_line(), ""], [4, 1])
    text, spans = example
    return prefix + text + suffix, [
        (start + len(prefix), end + len(prefix)) for start, end in spans
    ]
