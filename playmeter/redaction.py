"""Redact credentials from the journal and logs. HTTP and database client errors often include them."""

import re

MASK = "[hidden]"

# Each pattern captures a prefix in group 1 and matches the credential that follows it.
_CREDENTIAL_PATTERNS = (
    re.compile(r"(://[^/\s:@]*:)[^/\s@]+(?=@)"),
    re.compile(r"(/bot)\d+:[\w-]+"),
    re.compile(r"(\bBearer )[\w.~+/=-]+"),
    re.compile(
        r"""((?:token|secret|password|api[_-]?key)(?:=|["']: ?)["']?)[^\s&;,"']+""",
        re.IGNORECASE,
    ),
)
_registered_secrets: set[str] = set()


def register_secret(value: str) -> None:
    """Register a secret, such as a channel token, to be masked wherever it appears."""
    if value:
        _registered_secrets.add(value)


def format_redacted_error(error: BaseException) -> str:
    """Format an error as 'Type: message', masking registered secrets and common credential patterns."""
    text = f"{type(error).__name__}: {error}"
    for secret in sorted(_registered_secrets, key=len, reverse=True):
        text = text.replace(secret, MASK)
    for pattern in _CREDENTIAL_PATTERNS:
        text = pattern.sub(rf"\1{MASK}", text)
    return text
