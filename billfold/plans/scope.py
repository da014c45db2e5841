"""Job scope: the providers and accounts that a job processes."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import product
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull

from billfold.domain import PROVIDERS


@dataclass(frozen=True)
class Scope:
    """The `accounts` (all by default) of the given providers, excluding `left_out`. Labels must match exactly."""

    providers: Sequence[str] = PROVIDERS
    accounts: Sequence[str] | None = None
    left_out: Sequence[str] = ()

    @classmethod
    def from_note(cls, note: Mapping) -> Self:
        """Read the scope from batch metadata. A batch with no recorded scope may contain any account."""
        return cls(**note.get("scope", {}))

    def as_note(self) -> dict:
        """Serialize the scope as batch metadata."""
        return {"scope": asdict(self)}

    def has_row(self) -> Column:
        """Return a predicate for rows in scope. Adopted rows have no provider and match on account only."""
        account = col("source_system")
        in_scope = isnull("provider") | col("provider").isin(list(self.providers))
        if self.accounts is not None:
            in_scope &= account.isNotNull() & account.isin(list(self.accounts))
        if self.left_out:
            in_scope &= account.isNull() | ~account.isin(list(self.left_out))
        return in_scope

    def overlaps(self, other: Self, outside: Sequence[Self] = ()) -> bool:
        """Return whether the two scopes share a (provider, account) pair that is in none of the `outside` scopes."""
        labels = {
            label
            for scope in (self, other, *outside)
            for label in (*(scope.accounts or ()), *scope.left_out)
        }
        # None represents all accounts that no scope lists explicitly.
        shared = (
            pair
            for pair in product(PROVIDERS, [*labels, None])
            if self._has(*pair) and other._has(*pair)
        )
        return any(not any(scope._has(*pair) for scope in outside) for pair in shared)

    def is_within(self, *others: Self) -> bool:
        """Return whether this scope is a subset of the union of `others`."""
        return not self.overlaps(self, others)

    def _has(self, provider: str, account: str | None) -> bool:
        is_included = self.accounts is None or account in self.accounts
        return (
            provider in self.providers and is_included and account not in self.left_out
        )
