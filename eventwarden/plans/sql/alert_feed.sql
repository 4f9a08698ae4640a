-- uses: validation_suite
SELECT * FROM validation_suite WHERE priority = 'P0'
