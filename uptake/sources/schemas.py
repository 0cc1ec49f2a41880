"""Column definitions for the subscriber tables, and schemas for the streaming sources."""

from __future__ import annotations

from collections.abc import Iterable

KEY = "mbl_no"
RAW_BRAND = "term_brand"
IDENTITY_CHECK = "is_fins_face_rec"

# Location, demographic, plan, handset and previous handset columns, grouped by data type. Never used as features.
_DESCRIPTIVE_BY_TYPE = {
    "bigint": "city_cd",
    "string": """
        prov_name city_name provinces citys city_level sex_cd basic_name type1
        term_brand imei term_model term_fac os_detl scr_reso cpu_info sim_type
        chg_ago_term_type chg_ago_term_brand""",
    "int": """
        prov_cd age usr_sts_cd pron_cd section_no is_natl_roam is_parent is_child opendata_req_flag
        is_section_no_yd is_139_bill_read
        is_new_term last_term_time term_typ_cd term_style_cd os_cd os_typ_cd net_patn_cd card_patn_cd
        cutn_info_cd cpu_core touch_typ_cd touch_way_cd imp_typ_cd sell_area_cd mobile_body_rom mobile_rom
        exp_mem battery_typ_cd battery_vol main_pix front_pix wait_time_cd is__spt_bluetooth is_spt_nfc
        is_spt_fing chg_ago_term_sys chg_ago_term_net_pant""",
    "double": "usr_rsk_value scr_sz term_mkt_rltm_amt chg_ago_term_mkt_amt chg_ago_term_mkt_rltm_amt",
    "timestamp_ntz": "last_chg_term_tm term_ol_tm",
}
DESCRIPTIVE_COLUMNS = {
    name: dtype
    for dtype, names in _DESCRIPTIVE_BY_TYPE.items()
    for name in names.split()
}

# Account, subscriber, service, handset and membership codes, in table order.
CODE_COLUMNS = tuple("""
    pck_brand_cd usr_star_cd is_owe cm_mm_expe_trait_cd
    is_real_name_usr is_low_qty_usr is_marry is_college_student is_departure is_vnet_usr data_iral
    is_uthin_ph is_bscr_ph is_fm_ph is_camera_ph is_thr_anti_ph is_om_ph_ph is_stu_ph is_mc_ph is_pb_ph
    is_sw_ph is_gm_ph is_spt_dsds is_spt_fc is_spt_cur_dis is_spt_volte_call term_use_dur
    family_vnet campus_vnet is_company_employee
    """.split())

# Usage, fees and balances, in table order; "cm" stands for current month.
AMOUNT_COLUMNS = tuple("""
    cm_use_flow cm_call_tot_dur cm_waln_flow cm_pck_fixed_fee cm_arpu cm_ivr_fee cm_addvalue_fee
    last3_mon_avg_arpu last3_mon_avg_fee last3_mon_avg_vas_fee last6_mon_owe_cnt last6_mon_roam_cnt
    cm_fee_bal_fee cm_acct_fee cm_ref_bal_fee cm_local_ivr_fee cm_intl_ivr_fee cm_pck_out_intl_ivr_fee
    cm_oth_pay_fee cm_sms_fee cm_pck_out_flow_fee_sub cm_owe_amt_sub cm_sms_use_cnt
    """.split())

APPS = range(1, 89)


def app_counter_columns(apps: Iterable[int]) -> tuple[str, ...]:
    """Return the names of each app's two counter columns: visits and active days."""
    return tuple(f"app{app}{suffix}" for app in apps for suffix in ("", "_uniq"))


MODEL_COLUMNS = CODE_COLUMNS + AMOUNT_COLUMNS + app_counter_columns(APPS)


def _model_column_type(name: str) -> str:
    is_fractional = name in AMOUNT_COLUMNS and not name.endswith(("_cnt", "_dur"))
    return "double" if is_fractional else "int"


SUBSCRIBER_SCHEMA = ", ".join(
    [f"{name} {dtype}" for name, dtype in DESCRIPTIVE_COLUMNS.items()]
    + [f"{name} {_model_column_type(name)}" for name in MODEL_COLUMNS]
)

FEED_SCHEMA = f"feed_id bigint, mbl_no bigint, snapshot_at timestamp_ntz, loaded_at timestamp_ntz, {SUBSCRIBER_SCHEMA}"

SCORE_LOG_SCHEMA = (
    "score_id bigint, request_id bigint, model_name string, mbl_no bigint, city_cd bigint, "
    "scored_at timestamp_ntz, logged_at timestamp_ntz, probability double, label int"
)
