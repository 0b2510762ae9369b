"""Party resolution: which identifier names a party, and which rows may become edges.

Each side of a transfer (sender or receiver) is identified by the first usable
identifier among a list of tiers: an integer account column first, then text
identifiers read as whole numbers, then the party's name.  The winning value's
decimal text (or the name itself) is hashed into a party id in one shared
namespace, so the same number seen as an account, a tax number or a name is one
party.  Everything here is a column expression over one feed row: no join, no
shuffle, no lookup table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from transfergraph.functions.fingerprint import party_id
from transfergraph.functions.parsing import int_as_long, parse_identifier


@dataclass(frozen=True)
class PartyRule:
    """How one side of a channel's rows names its party.

    ``account`` is the integer account column tried first (null read as 0);
    winning it sets ``hasaccount`` to 1 and, when ``records_account`` is set,
    also stores the account number.  ``identifiers`` are tried next, in order:
    integer columns as they are, text columns (or SQL expressions over them)
    read as whole numbers.  ``name`` is the last resort and is also the name
    kept on the party; it is a column name or a SQL expression.
    """

    account: str | None
    identifiers: tuple[str, ...]
    name: str
    records_account: bool = False
    int_identifiers: tuple[str, ...] = ()


# Sender and receiver of an intrabank transfer: account, tax number, phone, name.
INTRABANK_SENDER = PartyRule("senderaccountnumber", ("sendertaxnumber", "senderphone"), "sendername")
INTRABANK_RECEIVER = PartyRule("receiveraccountnumber", ("receivertaxnumber", "receiverphone"), "receivername")

# Cash-desk outgoing payments try the customer's debited account first on both
# sides, then the side's own text account, identity number and name.  A passing
# payment with a debited account is therefore a self-loop on that account.
KASOUTGOING_SENDER = PartyRule(
    "paymentaccountnumber", ("senderaccountnumber", "senderidentitynumber"), "sendername", records_account=True
)
KASOUTGOING_RECEIVER = PartyRule(
    "paymentaccountnumber", ("receiveraccountnumber", "receiveridentitynumber"), "receivername", records_account=True
)


def _name(rule: PartyRule) -> Column:
    return F.expr(rule.name)


def _usable_numbers(rule: PartyRule) -> list[Column]:
    """The numeric tiers in their order, each null where it names nobody."""
    filled = lambda name: F.when(F.col(name) != 0, F.col(name).cast("bigint"))
    tiers = [] if rule.account is None else [filled(rule.account)]
    return tiers + [filled(i) if i in rule.int_identifiers else parse_identifier(F.expr(i)) for i in rule.identifiers]


def number_tiers(rule: PartyRule) -> list[Column]:
    """The numeric tiers in their order, each 0 where it names nobody."""
    return [F.coalesce(number, F.lit(0).cast("bigint")) for number in _usable_numbers(rule)]


def party_key(rule: PartyRule) -> Column:
    """Text of the first non-zero numeric tier, else the name unchanged.

    Every identifier occurs once in the expression, so none is parsed twice for a row.
    """
    return F.coalesce(*[number.cast("string") for number in _usable_numbers(rule)], _name(rule))


def account_won(rule: PartyRule) -> Column:
    if rule.account is None:
        return F.lit(False)
    return int_as_long(rule.account) != 0


def resolve_party(rule: PartyRule | None, gate: Column | None = None) -> dict[str, Column]:
    """Party fields ``id, hasaccount, accountnumber, name`` of one side.

    A row that fails ``gate`` (or a side with no rule) gets the unresolved
    party: id 0, no account, account number 0 and a null name.  The key is
    nulled before hashing, so gated rows cost no hash.
    """
    if rule is None:
        return {
            "id": F.lit(0).cast("bigint"),
            "hasaccount": F.lit(0),
            "accountnumber": F.lit(0).cast("bigint"),
            "name": F.lit(None).cast("string"),
        }
    passes = F.lit(True) if gate is None else gate
    won = account_won(rule)
    key = F.when(passes, party_key(rule))
    if rule.records_account and rule.account is not None:
        account_number = F.when(passes & won, int_as_long(rule.account)).otherwise(F.lit(0).cast("bigint"))
    else:
        account_number = F.lit(0).cast("bigint")
    return {
        "id": party_id(key),
        "hasaccount": F.when(passes & won, F.lit(1)).otherwise(F.lit(0)),
        "accountnumber": account_number,
        "name": F.when(passes, _name(rule)),
    }


def transfer_type_gate() -> Column:
    """Intrabank rows become edges only when either side's transfer type is 1."""
    return F.coalesce(F.col("sendermoneytransfertype") == 1, F.lit(False)) | F.coalesce(
        F.col("receivermoneytransfertype") == 1, F.lit(False)
    )


def payment_state_gate() -> Column:
    """Cash-desk payments become edges only in state 2 (a null state never passes)."""
    return F.coalesce(F.col("state") == 2, F.lit(False))
