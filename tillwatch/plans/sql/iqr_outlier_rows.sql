SELECT id, feature, x AS feature_value, side,
       if(side = 'low', lower_bound, upper_bound) AS bound, is_fraud
FROM $fenced_values
WHERE side NOTNULL
