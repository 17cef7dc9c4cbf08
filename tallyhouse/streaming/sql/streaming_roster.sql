--include employee_latest_version
