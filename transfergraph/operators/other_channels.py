"""Identity rules for the five channels whose standard projections stay unresolved.

These rules are an extension: the standard job leaves cash-desk incoming,
gold, cheque and remittance transfers out of the graph.  With them, each
channel names its parties by the same tiers and the same shared id namespace
as the resolved channels (accounts first, then tax or identity numbers, then
names), so a customer seen in several channels becomes one party.  Customer
numbers are not used as identifiers: they live in another number space than
accounts and would collide with account-based ids.  No channel here has a gate:
rows of every state and status count.
"""

from __future__ import annotations

from transfergraph.operators.identity import PartyRule
from transfergraph.operators.transfers import Projection
from transfergraph.sources.channels import CHEQUE, INCOMINGGOLD, KASINCOMING, MONEYGRAM, OUTGOINGGOLD

# Cash paid in to a customer's account: the credited account is the receiver.
KASINCOMING_RESOLVED = Projection(
    KASINCOMING,
    PartyRule(None, ("senderaccountnumber", "senderidentitynumber"), "sendername"),
    PartyRule(
        "paymentaccountnumber",
        ("receiveraccountnumber", "receiveridenditynumber"),
        "receivername",
        records_account=True,
    ),
)

# Gold sent from a customer account to a named receiver.
OUTGOINGGOLD_RESOLVED = Projection(
    OUTGOINGGOLD,
    PartyRule("senderaccountnumber", (), "sendername", records_account=True),
    PartyRule(None, ("receiveraccountnumber", "receivertaxnumber"), "receivername"),
)

# Gold received into a customer account (the payment account).
INCOMINGGOLD_RESOLVED = Projection(
    INCOMINGGOLD,
    PartyRule(None, ("senderaccount", "sendertaxnumber"), "sendercustomername"),
    PartyRule("paymentaccountnumber", (), "receivercustomername", records_account=True),
)

# A cheque pays from the drawer to the account it is presented to.
CHEQUE_RESOLVED = Projection(
    CHEQUE,
    PartyRule(None, ("draweraccountno", "drawetaxnumber"), "drawername"),
    PartyRule("accountnumber", (), "CAST(NULL AS STRING)", records_account=True),
)

# Remittances: the customer side carries an account; the side abroad only a name.
MONEYGRAM_RESOLVED = Projection(
    MONEYGRAM,
    PartyRule(
        "senderaccountnumber", (), "nullif(concat_ws(' ', senderfirstname, senderlastname), '')", records_account=True
    ),
    PartyRule(
        "receiveraccountnumber",
        (),
        "nullif(concat_ws(' ', receiverfirstname, receiverlastname), '')",
        records_account=True,
    ),
)

RESOLVED_OTHER_CHANNELS = (
    KASINCOMING_RESOLVED,
    OUTGOINGGOLD_RESOLVED,
    INCOMINGGOLD_RESOLVED,
    CHEQUE_RESOLVED,
    MONEYGRAM_RESOLVED,
)
