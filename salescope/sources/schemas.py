"""Declared schemas of the CRM extracts.

Reading with a declared schema (rather than trusting whatever a file says) makes a
drifted extract fail loudly at the scan and lets Spark prune columns before reading.
Timestamps are zone-less wall-clock values, so they are ``TimestampNTZType``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, B, D, TS, I = StringType(), BooleanType(), DateType(), TimestampNTZType(), IntegerType()

CRM_SCHEMAS: dict[str, StructType] = {
    "crm_user": _schema(
        ("id", S), ("name", S), ("employee_id__c", S), ("isactive", B), ("createddate", TS)),
    "employee_detail": _schema(
        ("employee__c", S), ("employee_number__c", S), ("employee_name__c", S), ("channel__c", S),
        ("manager_level_1__c", S), ("effective_start_date__c", D), ("effective_end_date__c", D)),
    "campaign": _schema(
        ("id", S), ("name", S), ("startdate", D), ("enddate", D), ("type", S), ("ownerid", S),
        ("owner_name", S), ("campaign_tactic__c", S), ("channel__c", S),
        ("online_submission_flow__c", S), ("campaign_originator__c", S)),
    "campaign_member": _schema(
        ("id", S), ("campaignid", S), ("contactid", S), ("leadid", S), ("status", S),
        ("call_touches__c", I), ("assigned_to__c", S), ("assigned_to_full_name__c", S),
        ("assigned_to_manager__c", S), ("assigned_to_director__c", S), ("assigned_to_channel__c", S),
        ("member_first_associated_date__c", D), ("isdeleted", B), ("lastmodifieddate", TS)),
    "campaign_member_extract": _schema(
        ("id", S), ("extractdate", D), ("campaignid", S), ("status", S), ("call_touches__c", I),
        ("assigned_to__c", S), ("isdeleted", B), ("lastmodifieddate", TS)),
    "task": _schema(
        ("id", S), ("ownerid", S), ("whoid", S), ("accountid", S), ("whatid", S), ("status", S),
        ("subject_type__c", S), ("calldisposition", S), ("activitydate", D), ("createddate", TS),
        ("lastmodifieddate", TS), ("isclosed", B), ("isdeleted", B), ("description", S)),
    "account": _schema(
        ("id", S), ("name", S), ("billingpostalcode", S), ("billingstate", S), ("region", S),
        ("annualrevenue", MONEY), ("numberofemployees", I), ("naics", S), ("is_customer", B),
        ("createddate", TS)),
    "contact": _schema(
        ("id", S), ("accountid", S), ("firstname", S), ("lastname", S), ("mailingpostalcode", S),
        ("mailingstate", S)),
    "crm_lead": _schema(
        ("id", S), ("company", S), ("postalcode", S), ("state", S), ("status", S),
        ("isconverted", B), ("createddate", TS)),
    "territory_assignment": _schema(
        ("id", S), ("postal_code__c", S), ("assigned_to__c", S), ("assigned_date__c", D)),
    "opportunity": _schema(
        ("id", S), ("accountid", S), ("campaignid", S), ("ownerid", S), ("createdbyid", S),
        ("owner_name", S), ("opportunity_owner_manager__c", S), ("owner_director__c", S),
        ("record_type", S), ("stagename", S), ("createddate", TS), ("closedate", D),
        ("product_category__c", S), ("ebu_revenue__c", MONEY),
        ("mrr_iot_applications_expected__c", MONEY), ("mrr_data_centre_cloud_expected__c", MONEY),
        ("mrr_wireless_expected__c", MONEY), ("mrr_wireline_fixed_access_expected__c", MONEY),
        ("mrr_security_expected__c", MONEY), ("contact_role_ids", ArrayType(S, True)),
        ("lastmodifieddate", TS)),
    "opportunity_field_history": _schema(
        ("id", S), ("opportunityid", S), ("field", S), ("oldvalue", S), ("newvalue", S),
        ("createdbyid", S), ("createddate", TS)),
}
