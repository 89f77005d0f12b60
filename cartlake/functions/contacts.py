"""Synthetic contact details for customers in India."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.functions.draws import RandomColumnGenerator

GIVEN_NAMES = """
    Aarav Aditi Akash Amrita Ananya Arjun Bhavna Chetan Deepa Dev Divya Farhan Gauri Harpreet
    Imran Isha Jaya Kabir Kavya Kiran Lakshmi Manish Meera Mohan Naveen Neha Nikhil Pooja Pranav
    Priya Rahul Rekha Rohan Sana Sanjay Shreya Sunil Tanvi Uday Varun Vidya Yash Zoya
""".split()

FAMILY_NAMES = """
    Agarwal Ahmed Banerjee Bhat Bose Chauhan Chopra Das Desai Dutta Fernandes Ghosh Gill Gupta
    Hegde Iyer Jain Joshi Kapoor Khan Kulkarni Malhotra Mehta Menon Mishra Naidu Nair Pandey Patel
    Pillai Rao Reddy Saxena Sen Shah Sharma Shetty Singh Thomas Verma Yadav
""".split()

CITIES = """
    Agra Ahmedabad Amritsar Bengaluru Bhopal Bhubaneswar Chandigarh Chennai Coimbatore Dehradun
    Delhi Guwahati Hyderabad Indore Jaipur Jodhpur Kanpur Kochi Kolkata Lucknow Ludhiana Madurai
    Mumbai Mysuru Nagpur Nashik Patna Pune Raipur Ranchi Shimla Surat Vadodara Varanasi
""".split()

STATES = (
    "Andhra Pradesh, Arunachal Pradesh, Assam, Bihar, Chhattisgarh, Goa, Gujarat, Haryana, "
    "Himachal Pradesh, Jharkhand, Karnataka, Kerala, Madhya Pradesh, Maharashtra, Manipur, "
    "Meghalaya, Mizoram, Nagaland, Odisha, Punjab, Rajasthan, Sikkim, Tamil Nadu, Telangana, "
    "Tripura, Uttar Pradesh, Uttarakhand, West Bengal"
).split(", ")

# Reserved for documentation by RFC 2606, so generated addresses never reach a real recipient.
EMAIL_DOMAINS = ("example.com", "example.net", "example.org")


def generate_contact_columns(rng: RandomColumnGenerator) -> dict[str, Column]:
    """Generate independent random columns for name, email, phone, city and state."""

    def generate_full_name(tag: str, separator: str) -> Column:
        given_name = rng.choice(f"{tag}.given", GIVEN_NAMES)
        return F.concat_ws(
            separator, given_name, rng.choice(f"{tag}.family", FAMILY_NAMES)
        )

    local_part = F.concat(
        F.lower(generate_full_name("email", ".")), rng.code("email.number", "", 8)
    )
    return {
        "customer_name": generate_full_name("name", " "),
        "email": F.concat_ws(
            "@", local_part, rng.choice("email.domain", EMAIL_DOMAINS)
        ),
        "phone": F.concat_ws(
            " ", F.lit("+91"), rng.integer("phone", 6 * 10**9, 10**10 - 1)
        ),
        "city": rng.choice("city", CITIES),
        "state": rng.choice("state", STATES),
    }
