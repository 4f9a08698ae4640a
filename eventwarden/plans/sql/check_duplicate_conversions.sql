-- uses: validation_suite
SELECT * FROM validation_suite WHERE check_id = 'CHECK_02_DUPLICATE_CONVERSIONS'
