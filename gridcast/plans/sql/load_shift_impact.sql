SELECT * EXCLUDE (model) FROM compare_shift_scenarios WHERE model = 'logistic'
