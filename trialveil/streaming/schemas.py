"""Explicit schemas for the streaming source tables."""

STREAM_SCHEMAS = {
    "demographics": (
        "dm_id bigint, studyid string, usubjid string, prior_usubjid string, siteid bigint, "
        "country string, subjname string, invnam string, brthdt date, age int, sex string, "
        "race string, armcd string, arm string, rficdtc string, rfstdtc string, rfendtc string, "
        "dthfl string"
    ),
    "ae_source1": (
        "ae_id bigint, studyid string, usubjid string, siteid bigint, sex string, age int, "
        "aeseq int, aeterm string, aedecod string, aebodsys string, aesev string, aetoxgr int, "
        "aeser string, aeshosp string, aestdtc date, aeendtc date, aedtc string, dose_mg int, "
        "updated_at timestamp_ntz"
    ),
    "ae_source2": (
        "ae_id bigint, usubjid string, aeseq smallint, studyid string, aestdtc timestamp_ntz, "
        "aeendtc date, aeterm string, aedecod string, aesev string, aeser string, aeshosp boolean, "
        "aeout string, dose_mg decimal(8,2), weight_kg double, reporter string, "
        "updated_at timestamp_ntz"
    ),
    "ae_source3": (
        "ae_id bigint, usubjid string, siteid string, aeseq int, aeterm string, aedecod string, "
        "aebodsys string, aesev string, aetoxgr string, aeser string, aestdtc string, "
        "aeendtc string, weight_kg decimal(5,1), narrative string, updated_at timestamp_ntz"
    ),
    "lab_results": (
        "result_id bigint, revision int, lbstat string, usubjid string, siteid bigint, sex string, "
        "age string, lbnam string, visitnum int, lbtestcd string, lborres string, lborresu string, "
        "lbdtc string, lbcomm string, received_at timestamp_ntz"
    ),
}
