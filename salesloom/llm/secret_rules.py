"""Regex rules for detecting secrets."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports the leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match whose ``group`` has fewer than
    ``min_length`` characters is discarded but still consumes its input. A finding spans the
    whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Return a content-based identifier, so that editing the rule invalidates cached results."""
        content = f"{self.group}:{self.min_length}:{self.pattern}".encode()
        return f"{self.kind}@{hashlib.sha256(content).hexdigest()[:16]}"


# Values assigned to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{6,}@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
