-- uses: calendar_days
SELECT * EXCLUDE (role) FROM calendar_days WHERE role = 'start'
