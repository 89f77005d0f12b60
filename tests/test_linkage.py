"""Compare record linkage with brute-force pairwise scoring. All test data is synthetic."""

import random
from collections import defaultdict
from functools import cache
from itertools import combinations
from os.path import commonprefix

from cartlake.datasets import CUSTOMERS
from cartlake.operators.linkage import DUPLICATES_PER_RECORD
from cartlake.plans.customers import golden
from tests.support import assert_same_rows, make_df, collect_dicts, make_row


def is_one_edit_apart(left: str, right: str) -> bool:
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def brute_force_linkage(accounts: list[dict]) -> list[tuple]:
    """Return (customer_id, person_id, highest match probability) for each account."""
    num_accounts = len(accounts)
    owners_by_field = {field: defaultdict(set) for field in golden.MATCH_FIELDS}
    for field, owners_by_value in owners_by_field.items():
        for account in accounts:
            if account[field.name]:
                owners_by_value[account[field.name]].add(account[field.owner])

    @cache
    def count_fuzzy_matches(field, value):
        return sum(
            len(owners)
            for candidate, owners in owners_by_field[field].items()
            if is_one_edit_apart(value, candidate)
        )

    def compute_agreement_weight(field, left, right):
        if left and left == right:
            num_other_owners = max(len(owners_by_field[field][left]) - 2, 0)
            return (
                field.same
                * num_accounts
                / (field.strangers + num_other_owners**field.crowding)
            )
        if left and right and field.near and is_one_edit_apart(left, right):
            return (
                field.near
                * num_accounts
                / max(
                    count_fuzzy_matches(field, left), count_fuzzy_matches(field, right)
                )
            )
        return 0

    clusters, scores = {
        account["customer_id"]: {account["customer_id"]} for account in accounts
    }, defaultdict(list)
    for left, right in combinations(accounts, 2):
        odds = DUPLICATES_PER_RECORD / num_accounts
        matching_fields = set()
        for field in golden.MATCH_FIELDS:
            if weight := compute_agreement_weight(
                field, left[field.name], right[field.name]
            ):
                matching_fields.add(field.name)
            odds *= max(weight, 1 - field.same - field.near)
        score = odds / (1 + odds)
        pair_ids = (left["customer_id"], right["customer_id"])
        if score >= golden.MATCH_THRESHOLD and any(
            map(matching_fields.issuperset, golden.IDENTIFYING_FIELD_SETS)
        ):
            cluster = clusters[pair_ids[0]] | clusters[pair_ids[1]]
            clusters |= dict.fromkeys(cluster, cluster)
            for key in pair_ids:
                scores[key].append(score)
    return [
        (key, min(cluster), max(scores[key], default=None))
        for key, cluster in clusters.items()
    ]


def test_linkage_matches_brute_force_when_same_name_accounts_sort_first(
    spark, many_tasks
):
    rng = random.Random(5)

    def generate_digits():
        return f"{rng.randrange(10**10):010}"

    def make_account(key, name=None, local_part=None, phone=None, city=None):
        contacts = {
            "email": f"{local_part or generate_digits()}@example.com",
            "phone": phone or generate_digits(),
        }
        return make_row(
            CUSTOMERS,
            key,
            customer_name=name or generate_digits(),
            city=city,
            **contacts,
        )

    accounts = [
        make_account("a namesake", "Zubin Quereshy", city="Agra"),
        make_account("another namesake", "Zubin Quereshi", city="Agra"),
        make_account("typos 0", "Zubin Quereshy", "zubinq", city="Agra"),
        make_account("typos 1", "Zubin Quereshi", "zubing", city="Agra"),
        make_account("renamed 0", "Ila Vohra", "ila1", "0000000001", "Kota"),
        make_account("renamed 1", "Ila Zaveri", "ila2", "0000000001", "Kota"),
        *(make_account(f"stranger {n}") for n in range(150)),
    ]
    for n in range(30):
        name, local_part, phone, city = (generate_digits() for _ in range(4))
        for member in range(10):
            names, local_parts = (
                [None, v, f"{v}a", f"{v}ab", f"{v}b"] for v in (name, local_part)
            )
            values = map(
                rng.choice, (names, local_parts, [phone, None, "none"], [city, None])
            )
            accounts.append(make_account(f"family {n} {member}", *values))
    customers_df = make_df(spark, CUSTOMERS, accounts)

    expected = brute_force_linkage(
        collect_dicts(golden.build_comparison_fields(customers_df))
    )
    person_ids = {key: person_id for key, person_id, _ in expected}
    assert (
        person_ids["typos 0"] == person_ids["typos 1"]
        and person_ids["renamed 0"] == person_ids["renamed 1"]
    )
    assert_same_rows(golden.match_accounts(customers_df), expected)
