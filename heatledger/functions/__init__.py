"""Column expressions shared by the operators: rounding, U-values, the heat-loss
formula, local calendar days, the correlation aggregate and JSON type tests."""

from heatledger.functions.columns import (
    decimal_type,
    decode_fixed_point,
    encode_fixed_point,
    heat_loss_kwh,
    json_is_fraction_number,
    json_is_integer,
    json_is_whole_number,
    local_day,
    pearson_r,
    round_half_up,
    strip_whitespace,
    u_value,
)
