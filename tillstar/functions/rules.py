"""Business rules over cleaned rows.

Each rule is a failing predicate. A null value passes every rule, so each
predicate is false, never null, for a null input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text e-mail shape: local part, '@', domain, '.', two or more letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

VALID_GENDERS = ("Male", "Female", "Unknown")
VALID_INCOMES = ("Low", "Medium", "High")
VALID_PAYMENTS = ("Credit Card", "Debit Card", "Cash", "PayPal", "Other")


def _fails(value: Column, bad: Column) -> Column:
    return value.isNotNull() & F.coalesce(bad, F.lit(False))


def invalid_age(age: Column) -> Column:
    return _fails(age, ~age.between(10, 100))


def negative_amounts(amount: Column) -> Column:
    return _fails(amount, amount < 0)


def invalid_ratings(ratings: Column) -> Column:
    return _fails(ratings, ~ratings.between(1, 5))


def invalid_email(email: Column) -> Column:
    return _fails(email, ~email.rlike(EMAIL_PATTERN))


def invalid_gender(gender: Column) -> Column:
    return _fails(gender, ~gender.isin(*VALID_GENDERS))


def invalid_income(income: Column) -> Column:
    return _fails(income, ~income.isin(*VALID_INCOMES))


def invalid_payment(payment_method: Column) -> Column:
    return _fails(payment_method, ~payment_method.isin(*VALID_PAYMENTS))


# The seven rules in the order they are charged: (reason, column, predicate).
RULES = (
    ("invalid_age", "age", invalid_age),
    ("negative_amounts", "amount", negative_amounts),
    ("invalid_ratings", "ratings", invalid_ratings),
    ("invalid_email", "email", invalid_email),
    ("invalid_gender", "gender", invalid_gender),
    ("invalid_income", "income", invalid_income),
    ("invalid_payment", "payment_method", invalid_payment),
)


def rule_failed(name: str, value: Column) -> Column:
    """Failing predicate of the named rule applied to ``value``."""
    for reason, _, predicate in RULES:
        if reason == name:
            return predicate(value)
    raise KeyError(name)


def first_failing_rule(rules=RULES) -> Column:
    """Name of the first rule a row fails, or null when it passes them all."""
    expr = None
    for reason, column, predicate in rules:
        cond = predicate(F.col(column))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr
