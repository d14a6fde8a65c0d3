SELECT * FROM vital_peaks
