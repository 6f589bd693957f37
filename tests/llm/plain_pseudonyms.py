"""Pure-Python, word-by-word reference for pseudonymizing cards, IBANs, IP addresses and emails.

All PII generated by this module is synthetic.
"""

import hashlib
import random
import re

import xxhash


def _permute_symbols(symbols, ranges, tweak, key):
    secret = hashlib.sha256(key.encode()).hexdigest()
    symbols = list(symbols)
    for round_no in range(10):
        inputs = [
            secret,
            tweak,
            list(map(list, ranges)),
            round_no,
            symbols[1 - round_no % 2 :: 2],
        ]
        round_hash = hashlib.sha256(
            "|".join(map(str, [*inputs, secret])).encode()
        ).hexdigest()
        for index in range(round_no % 2, len(symbols), 2):
            low, high = ranges[index]
            seed = xxhash.xxh64_intdigest(round_hash.encode(), 42)
            digest = xxhash.xxh64_digest(index.to_bytes(4, "little"), seed)
            shifted = symbols[index] - low + int.from_bytes(digest, signed=True)
            symbols[index] = low + shifted % (high - low + 1)
    return symbols


def _permute_digits(text, tweak, key):
    digits = list(map(int, re.findall(r"\d", text)))
    replacements = iter(_permute_symbols(digits, [(0, 9)] * len(digits), tweak, key))
    return re.sub(r"\d", lambda _: str(next(replacements)), text)


def _append_luhn_digit(payload):
    digits = [int(digit) for digit in reversed(payload) if digit.isdigit()]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return f"{payload}{-total % 10}"


def _build_iban(country, account):
    number = "".join(
        str(int(symbol, 36)) for symbol in f"{account}{country}00" if symbol != " "
    )
    return f"{country}{98 - int(number) % 97:02}{account}"


def _get_alphabet_range(code):
    ranges = ((ord(first), ord(last)) for first, last in ("az", "09", "àö", "øþ", "ая"))
    return next(
        ((low, high) for low, high in ranges if low <= code <= high), (code, code)
    )


def _pseudonymize_value(value, next_word, key):
    is_year = re.match(r"20\d\d .* \d{4}$", f"{value} {next_word}")
    if re.fullmatch(r"[2-9]\d{15}|[2-9]\d{3}( \d{4}){3}", value) and not is_year:
        issuer = value[: 2 if value[0] == "2" else 1]
        if _append_luhn_digit(value[:-1]) == value:
            account = value[len(issuer) : -1]
            return _append_luhn_digit(issuer + _permute_digits(account, issuer, key))
    if (
        re.fullmatch(r"[A-Z]{2}\d\d( [A-Z\d]{4}){2,7}( [A-Z\d]{1,3})?", value)
        and len(value) > 17
    ):
        if _build_iban(value[:2], value[4:]) == value:
            return _build_iban(value[:2], _permute_digits(value[4:], value[:2], key))
    if re.fullmatch(r"\d+(\.\d+){3}", value):
        octets = value.split(".")
        ranges = [[(0, 9), (10, 99), (100, 255)][len(octet) - 1] for octet in octets]
        return ".".join(
            map(str, _permute_symbols(map(int, octets), ranges, "ipv4", key))
        )
    if "@" in value and " " not in value:
        local_part, domain = value.split("@")
        codes = [
            ord(old.lower() if len(old.lower()) == 1 else old) for old in local_part
        ]
        letters = map(
            chr,
            _permute_symbols(
                codes, list(map(_get_alphabet_range, codes)), f"@{domain}", key
            ),
        )
        pairs = zip(letters, local_part, strict=True)
        return (
            "".join(new.upper() if old.isupper() else new for new, old in pairs)
            + f"@{domain}"
        )
    return None


def mask(text: str, key: str) -> str:
    """Pseudonymize valid PII values from left to right, preferring the longest word sequence."""
    words, output = [*text.split(" "), ""], []
    while len(words) > 1:
        counts = range(min(9, len(words) - 1), 0, -1)
        candidates = (
            _pseudonymize_value(" ".join(words[:count]), words[count], key)
            for count in counts
        )
        output.append(next(filter(None, candidates), words[0]))
        del words[: output[-1].count(" ") + 1]
    return " ".join(output)


def generate_pii_text(rng: random.Random) -> str:
    """Generate text with PII values adjacent to each other and to similar non-PII tokens."""

    def generate_digit_groups(count):
        return " ".join(str(rng.randrange(2000, 10_000)) for _ in range(count))

    def generate_phrases():
        card = _append_luhn_digit(generate_digit_groups(4)[:-1])
        local_part = "".join(rng.choices("abcXYZéÜñяЖłİ7", k=5))
        ip_address = ".".join(str(rng.randrange(256)) for _ in range(4))
        values = [
            card,
            card.replace(" ", ""),
            _build_iban("BE", f" {generate_digit_groups(3)}"),
            ip_address,
        ]
        values += [
            _build_iban("GB", f" WEST {generate_digit_groups(3)} 32"),
            f"{local_part}.x+1@müller.example",
        ]
        return [
            *values,
            generate_digit_groups(1),
            generate_digit_groups(3),
            "2024",
            "100",
            "EUR",
            "AB12",
            "and",
        ]

    return " ".join(rng.choice(generate_phrases()) for _ in range(rng.randint(1, 12)))
